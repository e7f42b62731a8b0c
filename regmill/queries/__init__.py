"""Predefined jobs and reports over a data directory, each a function of (spark, data_dir).

A data directory contains these Parquet tables, each as a file or directory named NAME.parquet:

- REGIME_landing: submitted files awaiting ingestion, one row per file with its content.
- REGIME_bronze and REGIME_headers: the raw and header tables of ingested files.
- schema_files, regime_settings and field_map: configuration tables.

Queries never modify the data directory. Those that write tables use a new scratch directory under
spark.checkpoint.dir and return the results read back from it.
"""
