"""Data I/O: explicit schemas, raw tables, CSV files and stored tables."""
