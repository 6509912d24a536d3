"""Readers and writers: Parquet tables, CSV exports, zipped CSV deliveries, SQL views."""
