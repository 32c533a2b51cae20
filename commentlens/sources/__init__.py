"""Readers and writers: the comment log, Parquet tables, API pages and JDBC."""
