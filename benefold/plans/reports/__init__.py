"""Coverage gap, cost spike and roster reports on the raw feeds, plus a combined scorecard."""
