"""Data I/O: schemas, CSV and Parquet files, stored tables and scratch space."""
