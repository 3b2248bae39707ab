"""DataFrame operators: each takes and returns DataFrames, composable with ``DataFrame.transform``."""
