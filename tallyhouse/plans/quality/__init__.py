"""Data-quality rules: record rules for product files, and JSON column rules for any table."""
