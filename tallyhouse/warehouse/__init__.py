"""Keyed Parquet tables: table specs, batch validation and merge logic."""
