"""Predefined jobs that run on a directory containing the service's input tables.

Each job is a function that takes ``(spark, tables_dir)`` and returns a DataFrame. Jobs that save tables or
models also accept an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Where a result can be expressed in SQL, a constant next to the function holds the equivalent DuckDB query for tests.
"""
