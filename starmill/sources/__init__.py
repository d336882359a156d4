"""Readers and writers: Parquet, CSV, catalog tables, versioned gold tables and JDBC."""
