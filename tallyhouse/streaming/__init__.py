"""Streaming jobs that incrementally update stored tables as rows or files arrive.

Each takes a streaming DataFrame and a `TableStore`, and returns the started query. There are no
watermarks: late data is never dropped, and results do not depend on row order, micro-batch
boundaries or restarts. The exceptions are the tables that record point-in-time state: the product
dimension and the merge log.
"""
