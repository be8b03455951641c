"""Data quality checks to run on an export before loading it."""
