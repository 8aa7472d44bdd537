"""Data quality checks and audits for incoming files and loaded tables."""
