"""Readers and writers for Parquet and CSV datasets, updatable tables, the catalog and shared scratch storage."""
