"""Data sources: Parquet source tables, CSV exports and delivery folders."""
