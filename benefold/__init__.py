"""Cleaning, loading and analysis of employer-benefits feeds on Apache Spark."""

__version__ = "0.1.0"
