"""Readers for Parquet tables, CSV deliveries and JSON documents."""
