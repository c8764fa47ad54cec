"""Models trained on claims data to detect patterns that fixed thresholds miss."""
