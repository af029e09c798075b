"""Read corpus tables and range-partition documents by id."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.sql_text import identifier
from tallyhouse.sources.scratch import materialize_with_metrics, scratch_scope
from tallyhouse.sources.tables import get_table_path

CORPUS_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
}

MAX_RANGES = 1 << 20
_SAMPLES_PER_RANGE = 32


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the documents or labels table with its declared schema."""
    return spark.read.schema(CORPUS_TABLES[name]).parquet(
        get_table_path(data_dir, name)
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Apply `select_texts` and drop rows with a null id."""
    return select_texts(docs).filter(F.isnotnull("doc_id"))


def columns_except(df: DataFrame, *excluded: str) -> list[Column]:
    """Return all columns except those named in `excluded`, ignoring case."""
    excluded = {name.lower() for name in excluded}
    return [
        F.col(identifier(name)) for name in df.columns if name.lower() not in excluded
    ]


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Mark a narrow per-document DataFrame as the build side of a shuffle hash join with the texts.

    It grows with the corpus, so it is never broadcast. Each task builds a hash table from its
    partition and streams the texts against it without sorting them.
    """
    return df.hint("shuffle_hash")


def deterministic_rand(*keys: Column | str) -> Column:
    """Hash the keys to a pseudorandom number in [0, 1) that is stable across task retries."""
    return F.pmod(F.xxhash64(*keys), F.lit(1 << 52)) / (1 << 52)


@scratch_scope()
def range_starts(
    docs: DataFrame, range_bytes: int, max_ranges: int = MAX_RANGES
) -> list[int]:
    """Return sorted boundary ids that split the corpus into ranges of about `range_bytes` of text.

    Boundaries come from a length-weighted sample, so that long documents do not skew the ranges.
    As in any range partitioning, one id per range is collected to the driver. A corpus that would
    need more than about `max_ranges` gets larger ranges instead.
    """
    weight = (F.octet_length("text") + 64) * (_SAMPLES_PER_RANGE / range_bytes)
    draws = F.array_repeat(
        "doc_id", F.floor(weight + deterministic_rand("doc_id")).cast("int")
    )
    sample, metrics = materialize_with_metrics(
        select_texts_with_id(docs).select(F.explode(draws).alias("doc_id")),
        draws=F.count("*"),
    )
    stride = max(_SAMPLES_PER_RANGE, math.ceil(metrics["draws"] / max_ranges))
    starts = sample.orderBy("doc_id").filter(
        F.monotonically_increasing_id() % stride == 0
    )
    return sorted(set(starts.toArrow()["doc_id"].to_pylist()))


def with_range_id(docs: DataFrame, starts: Sequence[int], output_col: str) -> DataFrame:
    """Add a range id column: the count of `starts` at or below `doc_id`, found by binary search."""
    boundaries = F.split(F.lit(",".join(map(str, starts))), ",").try_cast(
        "array<bigint>"
    )
    steps = F.lit([2**power for power in range(len(starts).bit_length(), -1, -1)])

    def advance(index, step):
        can_advance = F.get(boundaries, index + step - 1) <= F.col("doc_id")
        return F.when(can_advance, index + step).otherwise(index)

    return docs.withColumn(output_col, F.aggregate(steps, F.lit(0), advance))
