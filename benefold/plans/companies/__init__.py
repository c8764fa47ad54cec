"""Employer dimension table, enrichment by email domain and corporate group detection."""
