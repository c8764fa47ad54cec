"""End-to-end jobs: the three reports, employee cleaning, and the combined pipeline."""
