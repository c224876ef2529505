"""Data quality checks for source feeds and stored tables."""
