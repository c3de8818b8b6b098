"""Views of individual report steps, for tracing a metric back to its source rows.

Each view is a function that takes a SparkSession and a directory of source tables.
"""
