"""Data quality monitoring for the feeds: volume, freshness, column profiles and keys."""
