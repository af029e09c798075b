"""Spark jobs that load, validate and report on derivatives market data."""

__version__ = "0.2.0"
