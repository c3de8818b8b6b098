"""Column expressions for ids, timestamps, payloads and measures, using only Spark built-in functions."""
