"""Column expressions and row-wise transforms built from Spark's built-in functions."""
