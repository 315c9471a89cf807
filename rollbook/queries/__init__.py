"""Predefined jobs over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write files use a new directory under ``spark.checkpoint.dir`` unless ``output_dir`` is
given. The ``.sql`` files in ``sql/`` contain the equivalent DuckDB queries.
"""
