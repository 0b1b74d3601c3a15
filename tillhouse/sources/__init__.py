"""Readers for till files, POST requests and product files, plus Parquet table storage."""
