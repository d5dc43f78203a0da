"""Predefined queries that run the library's jobs on a directory of Parquet datasets.

Each query takes ``(spark, data_dir)`` and returns a flat DataFrame. Queries that write tables use a new schema stored
under ``spark.checkpoint.dir``. A constant ending in ``_SQL`` is the DuckDB equivalent of the query above it and reads
the same datasets as views; the tests compare the two results.
"""
