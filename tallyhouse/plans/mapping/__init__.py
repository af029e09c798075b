"""Metadata-driven loads, with column mappings and transformation rules from a control table."""
