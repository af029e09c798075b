"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with a long `doc_id` and a string `text`. Unless otherwise noted:

- null text is treated as empty, and text is never truncated;
- other columns are ignored, regardless of their names;
- empty input produces empty output with the usual schema.

Per-document operators return one row per input row. Operators that compare documents identify them
by `doc_id`: repeated rows count as one document rather than as duplicates of each other, and rows
with a null id are dropped. Different texts should not share an id; if they do, no error is raised,
but the result for one may be applied to the other.
"""
