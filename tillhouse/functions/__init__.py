"""Column expressions for text, amounts, dates and JSON, using only Spark's built-in functions."""
