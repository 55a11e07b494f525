"""Readers for the raw exports: Parquet tables, JSON pages, tab-separated segments and CSV files."""
