"""Predefined queries over a directory containing the standard tables.

Each query takes a SparkSession and the directory path, and returns a DataFrame. Any output is
written to the application's shared directory; use the jobs in `fieldsieve.plans` for custom paths.
"""
