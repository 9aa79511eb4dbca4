"""Readers and writers for raw CSV files, processed CSV tables and Parquet datasets."""
