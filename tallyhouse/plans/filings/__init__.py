"""Ingest the daily filings in which repositories report their open swaps.

A filing is a pipe-delimited file whose name identifies its *slice*: asset class, filer and file
date. It is *loadable* if it passes validation. A slice may be resubmitted in full; its latest
loadable filing by arrival order is *current*, and the earlier ones are *superseded*.
"""
