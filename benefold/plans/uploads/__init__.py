"""Ingestion of uploaded files with varying headers and data quality issues."""
