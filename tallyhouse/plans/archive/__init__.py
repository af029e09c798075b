"""Deduplication and analysis of the option and futures archives of large-trader positions."""
