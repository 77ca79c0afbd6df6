"""Co-occurrence graphs and graph algorithms.

Iterations checkpoint to the shared scratch directory, so losing an executor recomputes one step.
"""
