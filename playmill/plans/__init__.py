"""Batch jobs and reports, composed from the operators and sources.

``run_*`` functions are jobs that take DataFrames, an output directory and settings. Functions
that take ``(spark, data_dir)`` are named queries over a directory of input tables. Each module
has a companion ``*_sql`` module of equivalent DuckDB queries, and the tests compare their results.
"""
