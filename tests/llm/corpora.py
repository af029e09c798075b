"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import os
from collections.abc import Iterable
from random import Random

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.tables import create_local_df

needs_tokenizers = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ,
    reason="Set TOKENIZER_DIR to the folder of tokenizer files.",
)

# Column names the operators also use, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = """
    id digest size path bucket tile shard rest given block candidates content places ids label score
    piece length offset sequence_id n_words n_removed secrets fingerprint kept class_id
""".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate lines of random words; texts with different seeds have no passage in common."""
    random = Random(seed)
    syllables = ["ka", "lo", "mi", "ren", "tu", "sé", "ña", "or", "bli", "the", "ung"]
    return "".join(
        "".join(random.choices(syllables, k=random.randint(1, 5)))
        + random.choice("       \n")
        for _ in range(num_words)
    ).strip()


LONG_TEXT = generate_text(-1, 150_000)

# Null, empty, blank, very long and duplicate texts, extreme IDs, a duplicate row and a null ID.
EDGE_CASE_ROWS = [
    (-(2**63), generate_text(-2, 90)),
    (-1, None),
    (0, ""),
    (1, " \t\r\n\x0b\x0c "),
    (2, "two words"),
    (3, LONG_TEXT),
    (4, "x" * 3000 + " \x00 😀  ▁ <|endoftext|> It's  é"),
    (5, generate_text(-3, 90)),
    (5, generate_text(-3, 90)),
    (None, generate_text(-4, 90)),
    (2**63 - 1, generate_text(-2, 90)),
]
EDGE_CASE_TEXTS = {
    doc_id: text for doc_id, text in EDGE_CASE_ROWS if doc_id is not None
}
NON_NULL_ID_ROWS = [row for row in EDGE_CASE_ROWS if row[0] is not None]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition `(doc_id, text)` DataFrame, plus a null and conflicting columns."""
    df = create_local_df(spark, rows, "doc_id long, text string").repartition(3)
    extra_columns = {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    return df.withColumns({"lang": F.lit(None).cast("string"), **extra_columns})
