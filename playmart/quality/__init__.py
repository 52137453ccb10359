"""Data quality checks and diagnostics for the raw files, staging tables and star schema."""
