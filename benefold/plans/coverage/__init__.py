"""Plan coverage periods, carrier liability and uncovered claims."""
