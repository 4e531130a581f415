"""Runnable jobs. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Jobs that write output also take ``output_dir``, which defaults to a new directory in the
cluster's shared scratch space. Each ``*_sql`` module holds the DuckDB reference queries that
tests use to verify the corresponding jobs.
"""
