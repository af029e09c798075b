"""Upsert order files into the orders table and run saved queries by name."""
