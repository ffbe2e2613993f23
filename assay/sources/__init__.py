"""Readers for files (CSV, JSON, Parquet, Avro, text, raw lines) and JDBC tables."""
