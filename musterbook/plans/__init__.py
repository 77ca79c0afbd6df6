"""Reports and dashboard datasets, by subject.

Each comes as a function from DataFrames to a DataFrame, and as a `run_` function that takes a
session and a table folder. A `.sql` file of the same name states the result a second time, in
plain DuckDB SQL, and the tests compare the two.
"""
