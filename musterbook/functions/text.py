"""String column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lists of roles, games and names are stored as strings delimited by this separator.
LIST_SEPARATOR = ", "

# All Unicode whitespace characters; the ideographic space U+3000 has the highest code point.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's `trim` removes only U+0020."""
    return F.btrim(text, F.lit(WHITESPACE))


def list_items(text: Column | str) -> Column:
    """Split a delimited string into its distinct non-empty items, without trimming them."""
    return F.array_distinct(F.array_remove(F.split(text, LIST_SEPARATOR), ""))


def join_sorted(items: Column | str, separator: str = LIST_SEPARATOR) -> Column:
    """Concatenate array elements in code point order, returning null for an empty array."""
    return F.when(F.size(items) > 0, F.array_join(F.sort_array(items), separator))


def join_distinct(text: Column | str, separator: str = LIST_SEPARATOR) -> Column:
    """Aggregate: concatenate distinct non-null values in code point order (null if none)."""
    return join_sorted(F.collect_set(text), separator)


def contains_ignore_case(text: Column | str, substring: str) -> Column:
    """Check whether `text` contains the literal `substring` after Unicode-lowercasing both."""
    return F.lower(text).contains(F.lower(F.lit(substring)))
