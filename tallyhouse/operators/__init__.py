"""Reusable, job-agnostic DataFrame transformations.

All operators handle data skew: the rows of a hot key are never concentrated in a single task.
"""
