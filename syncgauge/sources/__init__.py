"""Readers for the input tables: Parquet directories, text exports and the metadata database."""
