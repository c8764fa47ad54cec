"""Claims: staging, stored tables, costs over time and the distribution of amounts."""
