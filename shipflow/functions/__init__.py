"""Column-level rules: pure functions from Columns to a Column."""
