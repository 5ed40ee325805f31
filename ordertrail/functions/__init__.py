"""Column-level helpers built only from Spark's built-in expressions."""
