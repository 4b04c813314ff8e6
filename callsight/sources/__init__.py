"""Readers and loaders: Parquet tables, landed CSV exports, the topic taxonomy."""
