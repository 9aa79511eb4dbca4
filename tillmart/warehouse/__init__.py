"""Data mart storage: tables, incremental loads, amendments and derived datasets."""
