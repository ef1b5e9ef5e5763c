"""Job definitions. Each job takes ``(spark, data_dir, options)`` and returns a result DataFrame.

Each ``*_sql`` module contains DuckDB reference queries for the corresponding job module. The tests
validate job output against these queries.
"""
