"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory. Its output is
written as Parquet and read back as the input of the next stage. Every stage except the last
preserves its input columns, regardless of their names, and keeps `n_chars` in sync with the text.

Null and empty texts are scored by the classifier like any other text and count as duplicates of
each other. Repeated rows are deduplicated, rows with a null id are dropped, and empty input
produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.sql_text import identifier
from tallyhouse.llm.documents import (
    columns_except,
    hint_shuffle_hash,
    read_corpus_table,
)
from tallyhouse.llm.jaccard_join import drop_near_duplicates
from tallyhouse.llm.jobs import MIN_QUALITY, PACKING_TOKENIZER, learn_quality
from tallyhouse.llm.packing import tokenize_and_chunk, pack_chunks
from tallyhouse.llm.quality import score_documents
from tallyhouse.llm.repeated_phrases import remove_repeated_phrases
from tallyhouse.llm.secret_scan import redact_secrets
from tallyhouse.llm.vocabularies import tokenizer_path
from tallyhouse.sources.scratch import stored_result


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the quality labels and drop documents scoring below `MIN_QUALITY`."""
    scores = score_documents(docs, learn_quality(docs, sf_dir))
    passing_ids = hint_shuffle_hash(
        scores.filter(F.col("score") >= MIN_QUALITY).select("doc_id")
    )
    return docs.join(passing_ids, docs["doc_id"] == passing_ids["doc_id"], "left_semi")


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in an earlier document, and drop documents that lose all their words."""
    return _apply_text_operator(
        docs,
        lambda df: remove_repeated_phrases(df).filter(
            "n_removed < greatest(n_words, 1)"
        ),
    )


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each detected secret with a placeholder."""
    return _apply_text_operator(docs, redact_secrets)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids, assigned sequence and position within it."""
    return pack_chunks(tokenize_and_chunk(docs, tokenizer_path(PACKING_TOKENIZER)))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("jaccard_join", keep_one_of_each_class),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", redact_credentials),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in `sf_dir`."""
    return _run_stages(read_corpus_table(spark, sf_dir), sf_dir, len(STAGES))


@stored_result
def _run_stages(docs: DataFrame, sf_dir: str, count: int) -> DataFrame:
    """Run the first `count` stages.

    The recursion ensures that each stage's files are deleted once the next stage is written.
    """
    if count > 1:
        docs = _run_stages(docs, sf_dir, count - 1)
    _, stage = STAGES[count - 1]
    return stage(docs.sparkSession, docs, sf_dir)


def _apply_text_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a text operator, nesting the other columns in a struct so it cannot overwrite them."""
    nested = docs.select(
        "doc_id", "text", F.struct(columns_except(docs, "text")).alias("given")
    )
    return (
        operator(nested)
        .select("given.*", "text")
        .withColumn("n_chars", F.length("text").cast("long"))
        .select(*map(identifier, docs.columns))
    )
