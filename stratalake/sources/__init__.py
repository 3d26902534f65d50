"""Readers: landed bronze files, JSON and Parquet scans, file listings, the paged API."""
