"""Token counting with a persistent cache to avoid re-encoding texts."""

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.documents import hint_shuffle_hash, select_texts
from tallyhouse.llm.tasks import map_slices
from tallyhouse.llm.vocabularies import (
    ENCODING_SLICE_BYTES,
    ID_TYPE,
    TokenizerFile,
    library_encoder,
)
from tallyhouse.sources.filesystem import FileSystem
from tallyhouse.sources.scratch import materialize, materialize_with_metrics
from tallyhouse.sources.tables import create_empty_df

_CACHE_SCHEMA = "content binary, n_tokens long"


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_dir: str) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` (no special tokens added) for each row.

    Counts are cached in `cache_dir`, keyed by the digests of the tokenizer version and the
    normalized text. Only cache misses are encoded, once per distinct text, and their counts are
    appended to the cache. Runs can share a cache because duplicate entries are harmless.

    Normalization never changes the tokens: null text is treated as empty and has no tokens, and
    whitespace is collapsed only if the tokenizer does so itself. Duplicate rows and rows with a
    null id are counted like any other row.
    """
    spark = docs.sparkSession
    tokenizer_file = TokenizerFile.read(tokenizer_path)
    cache_path = f"{cache_dir.rstrip('/')}/tokenizer={tokenizer_file.version_digest()}"
    if FileSystem(spark, cache_path).exists(cache_path):
        cache = spark.read.schema(_CACHE_SCHEMA).parquet(cache_path)
    else:
        cache = create_empty_df(spark, _CACHE_SCHEMA)

    texts = select_texts(docs)
    digest_col = _content_digest(tokenizer_file)
    digests = materialize(
        texts.select(
            "doc_id", digest_col, F.octet_length("text").cast("long").alias("n_bytes")
        )
    )
    is_miss = F.isnull("n_tokens")
    uncached_id = F.when(is_miss, F.col("example"))
    lookup_results, metrics = materialize_with_metrics(
        digests.groupBy("content")
        .agg(F.min("doc_id").alias("example"))
        .join(cache.dropDuplicates(["content"]), "content", "left"),
        misses=F.count_if(is_miss),
        least=F.min(uncached_id),
        greatest=F.max(uncached_id),
    )
    counts = lookup_results.filter(~is_miss).select("content", "n_tokens")
    if metrics["misses"]:
        # New texts tend to have new ids, so a range filter avoids rereading and shuffling old ones.
        in_range = F.col("doc_id").between(metrics["least"], metrics["greatest"])
        candidates = texts.filter(in_range | F.isnull("doc_id")).select(
            "doc_id", digest_col, "text"
        )
        uncached_texts = _get_uncached_texts(candidates, lookup_results.filter(is_miss))
        new_counts = materialize(
            _compute_token_counts(uncached_texts, tokenizer_file).distinct()
        )
        new_counts.write.mode("append").parquet(cache_path)
        counts = counts.union(new_counts)
    return digests.join(counts, "content").select("doc_id", "n_bytes", "n_tokens")


def _content_digest(file: TokenizerFile) -> Column:
    text = (
        F.regexp_replace("text", r"\s+", " ")
        if file.collapses_spaces()
        else F.col("text")
    )
    return F.unhex(F.sha2(text, 256)).alias("content")


def _get_uncached_texts(texts: DataFrame, misses: DataFrame) -> DataFrame:
    """Return the text for each cache miss, joining on id and digest since ids may not be unique."""
    miss_keys = hint_shuffle_hash(misses.selectExpr("example", "content AS missed"))
    join_condition = F.expr("doc_id <=> example AND content <=> missed")
    return texts.join(miss_keys, join_condition, "left_semi").select("content", "text")


def _compute_token_counts(texts: DataFrame, file: TokenizerFile) -> DataFrame:
    def count_batch_tokens(batch):
        ids = library_encoder(file)(batch["text"])
        return [batch["content"], pc.divide(pc.binary_length(ids), ID_TYPE.itemsize)]

    return map_slices(texts, count_batch_tokens, _CACHE_SCHEMA, ENCODING_SLICE_BYTES)
