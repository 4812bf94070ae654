"""Predefined jobs that run on a directory of tables.

Every job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that write
output also take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Each job module's ``*_sql`` counterpart defines equivalent DuckDB reference queries for the tests.
"""
