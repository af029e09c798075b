"""Monitoring and table store maintenance for all file feeds."""
