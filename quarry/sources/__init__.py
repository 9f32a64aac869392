"""Readers for the input tables (Parquet, CSV export, streams)."""
