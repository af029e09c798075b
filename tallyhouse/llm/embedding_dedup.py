"""Near-duplicate detection for embeddings using a pivot-permutation index.

Each vector's signature is the ordered list of its nearest reference points (pivots), and the vector
is added to the inverted lists of the first few. Similar vectors rank the pivots in a similar order,
so vectors that share an inverted list and enough pivots become candidate pairs, which are then
verified by cosine similarity.
"""

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tallyhouse.llm.arrays import lengths_to_offsets, element_indices
from tallyhouse.llm.linking import (
    BLOCK_SIZE,
    assign_clusters,
    deal_into_tiles,
    deduplicate_by_digest,
    link_tiles,
    list_intersection_sizes,
)
from tallyhouse.llm.tasks import Columns, map_shards, map_slices
from tallyhouse.sources.scratch import (
    materialize,
    materialize_with_metrics,
    stored_result,
)

_ROWS_PER_PRODUCT = 256
_RECALL_BLOCK = 2048


@dataclass(frozen=True)
class IndexSettings:
    """Cosine similarity threshold for linking vectors, and index parameters.

    The pivots are a sample of 8 * sqrt(n) distinct vectors, capped at `max_pivots`. A vector's
    signature is its `described_by` nearest pivots, and it is indexed under the first `listed_under`
    of them. Candidate pairs must share at least `min_shared` pivots.

    No two pivots have a cosine similarity of `pivot_cosine` or more, since many pivots within one
    near-duplicate cluster would split it across inverted lists. Raise that limit for a model whose
    embeddings all lie in a narrow cone.
    """

    threshold: float = 0.9
    max_pivots: int = 16_384
    described_by: int = 16
    listed_under: int = 8
    min_shared: int = 3
    pivot_cosine: float = 0.6
    block_members: int = BLOCK_SIZE


@stored_result
def near_duplicate_vectors(
    embeddings: DataFrame, settings: IndexSettings = IndexSettings()
) -> DataFrame:
    """Cluster near-duplicate vectors in a DataFrame of `vec_id` and `embedding`.

    Returns `vec_id`, `n_links`, `component_id` and `kept` for each vector. Two vectors are linked
    if they are a candidate pair and their double-precision cosine similarity meets the threshold.
    Each connected component is identified by its lowest `vec_id`, which is the vector to keep.

    A vector that is null, empty or zero, or has a null or non-finite element, is never linked, nor
    are vectors of different dimensions. Other columns are ignored, repeated rows are deduplicated,
    rows with a null id are dropped, and empty input produces empty output.
    """
    members, vectors = deduplicate_by_digest(_with_vector_digests(embeddings))
    pivots = _choose_pivots(vectors, settings)
    pivots_bc = embeddings.sparkSession.sparkContext.broadcast(pivots)

    def add_signatures(batch):
        nearest = _find_nearest_pivots(
            batch["vector"], pivots_bc.value, settings.described_by
        )
        return [*batch.columns, nearest]

    schema = vectors.schema.toDDL() + ", pivots array<int>"
    signatures = materialize(map_slices(vectors, add_signatures, schema))
    settings = replace(settings, min_shared=min(settings.min_shared, len(pivots)))
    tiles = deal_into_tiles(_build_inverted_lists(signatures, settings), signatures)
    links = link_tiles(tiles, partial(_verify_candidates, settings=settings))
    return assign_clusters(members, links).selectExpr(
        "id AS vec_id", "n_links", "class_id AS component_id", "id = class_id AS kept"
    )


def measure_recall(
    embeddings: DataFrame,
    dedup_result: DataFrame,
    threshold: float = 0.9,
    query_step: int = 50,
) -> DataFrame:
    """Measure the recall of a `near_duplicate_vectors` result against brute-force search.

    Vectors whose id is divisible by `query_step` serve as queries and are compared blockwise with
    all vectors. Returns one row with `true_links`, `found_links` and `recall`. Recall is null if
    there are no true links.
    """
    vectors = materialize(
        _with_vector_digests(embeddings).dropna().dropDuplicates(["id"]).drop("digest")
    )
    queries = vectors.filter(F.col("id") % query_step == 0)
    n_query_blocks, n_vector_blocks = (
        max(math.ceil(df.count() / _RECALL_BLOCK), 1) for df in (queries, vectors)
    )

    def assign_tiles(df, n_blocks, n_other_blocks, tile_fn):
        other = F.explode(F.sequence(F.lit(0), F.lit(n_other_blocks - 1)))
        block = F.pmod(F.xxhash64("id"), F.lit(n_blocks))
        return df.withColumn("other", other).withColumn(
            "tile", tile_fn(block, F.col("other"))
        )

    def count_links(query_block, vector_block):
        lengths = (
            side["vector"].combine_chunks().value_lengths()
            for side in (query_block, vector_block)
        )
        comparable = np.equal.outer(*map(np.asarray, lengths))
        comparable &= np.not_equal.outer(
            query_block["id"].to_numpy(), vector_block["id"].to_numpy()
        )
        normalized = _l2_normalize(
            pa.concat_tables([query_block, vector_block])["vector"].combine_chunks()
        )
        is_similar = (
            normalized[: len(query_block)] @ normalized[len(query_block) :].T
            >= threshold
        )
        return [query_block["id"], (comparable & is_similar).sum(axis=1)]

    exact_counts = map_shards(
        "tile",
        count_links,
        "vec_id long, links long",
        assign_tiles(
            queries,
            n_query_blocks,
            n_vector_blocks,
            lambda q, v: q * n_vector_blocks + v,
        ),
        assign_tiles(
            vectors,
            n_vector_blocks,
            n_query_blocks,
            lambda v, q: q * n_vector_blocks + v,
        ),
    )
    return (
        exact_counts.groupBy("vec_id")
        .agg(F.sum("links").alias("links"))
        .join(dedup_result, "vec_id")
        .agg(F.sum("links").alias("true_links"), F.sum("n_links").alias("found_links"))
        .withColumn("recall", F.try_divide("found_links", "true_links"))
    )


def _with_vector_digests(embeddings: DataFrame) -> DataFrame:
    """Return `id`, `vector` and `digest` (null for null, empty, zero or non-finite vectors)."""
    df = embeddings.selectExpr("bigint(vec_id) AS id", "embedding AS vector").dropna(
        subset="id"
    )
    return map_slices(df, _add_digests, df.schema.toDDL() + ", digest binary")


def _add_digests(batch: pa.RecordBatch) -> Columns:
    values = batch["vector"].flatten().to_numpy(zero_copy_only=False).astype(float)
    offsets = lengths_to_offsets(
        batch["vector"].value_lengths().fill_null(0).to_numpy()
    )
    n_nonfinite = np.diff(lengths_to_offsets(~np.isfinite(values))[offsets])
    n_nonzero = np.diff(lengths_to_offsets(values != 0)[offsets])
    digests = [
        xxh3_128_digest(values[start:stop]) if is_valid else None
        for start, stop, is_valid in zip(
            offsets, offsets[1:], (n_nonfinite == 0) & (n_nonzero > 0)
        )
    ]
    return [*batch.columns, digests]


def _to_scaled_matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as rows of doubles, truncated or zero-padded to `width` (default: the longest).

    Each row is scaled by a power of two, which is exact and prevents overflow when squaring.
    """
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(initial=1), width or 0)))
    matrix[element_indices(lengths)] = vectors.flatten().to_numpy()
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)[:, :width]


def _l2_normalize(vectors: pa.ListArray) -> np.ndarray:
    matrix = _to_scaled_matrix(vectors)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _choose_pivots(vectors: DataFrame, settings: IndexSettings) -> np.ndarray:
    sample_size = min(math.ceil(8 * math.sqrt(vectors.count())), settings.max_pivots)
    sample = vectors.orderBy(F.xxhash64("id")).limit(sample_size).toArrow()["vector"]
    normalized = _l2_normalize(sample.combine_chunks()).astype(np.float32)
    keep_mask = np.ones(len(normalized), bool)
    for start in range(0, len(normalized), _ROWS_PER_PRODUCT):
        stop = start + _ROWS_PER_PRODUCT
        is_similar = (
            normalized[start:stop] @ normalized[:stop].T >= settings.pivot_cosine
        )
        keep_mask[start:stop] = ~np.tril(is_similar, start - 1).any(axis=1)
    return normalized[keep_mask]


def _find_nearest_pivots(vectors: pa.ListArray, pivots: np.ndarray, k: int) -> pa.Array:
    """Return the indices of each vector's `k` nearest pivots, nearest first."""
    k, results = min(k, len(pivots)), []
    for start in range(0, len(vectors), _ROWS_PER_PRODUCT):
        matrix = _to_scaled_matrix(
            vectors[start : start + _ROWS_PER_PRODUCT], pivots.shape[1]
        )
        distances = -(matrix.astype(np.float32) @ pivots.T)
        nearest = np.argpartition(distances, k - 1)[:, :k]
        order = np.argsort(np.take_along_axis(distances, nearest, axis=1))
        results.append(np.take_along_axis(nearest, order, axis=1))
    return pa.FixedSizeListArray.from_arrays(np.concatenate(results).ravel(), k)


def _build_inverted_lists(signatures: DataFrame, settings: IndexSettings) -> DataFrame:
    """Return one row per posting: the vector's `id`, its `bucket` and that bucket's `blocks` count.

    Candidate pairs share at least one more pivot, so a long list can be split by a second pivot
    without losing any pairs. A list is split only if that shuffles fewer rows, which is not the
    case for a cluster of near duplicates.
    """
    postings = signatures.select(
        "id",
        "pivots",
        F.size("vector").alias("length"),
        F.explode(F.slice("pivots", 1, settings.listed_under)).alias("pivot"),
    ).withColumn("bucket", F.xxhash64("length", "pivot"))
    n_blocks = F.ceil(F.count("*") / settings.block_members)
    size_aggs = n_blocks.alias("blocks"), (n_blocks * F.count("*")).alias("rows")
    output_cols = ["id", "bucket", "blocks"]
    is_long = F.col("blocks") >= settings.described_by
    lists, metrics = materialize_with_metrics(
        postings.groupBy("bucket").agg(*size_aggs), long=F.count_if(is_long)
    )
    if not metrics["long"] or settings.min_shared < 2:
        return postings.join(lists, "bucket").select(output_cols)

    long_lists = lists.filter(is_long).selectExpr(
        "bucket AS parent", "rows AS undivided"
    )
    sub_postings = (
        postings.withColumnRenamed("bucket", "parent")
        .join(long_lists, "parent", "left_semi")
        .withColumn("second", F.explode(F.array_remove("pivots", F.col("pivot"))))
        .withColumn("bucket", F.xxhash64("parent", "second"))
    )
    sublists = materialize(
        sub_postings.groupBy("parent", "bucket").agg(*size_aggs).filter("rows > 1")
    )
    costs = (
        sublists.groupBy("parent")
        .agg(F.sum("rows").alias("rows"))
        .join(long_lists, "parent")
    )
    to_split = materialize(costs.filter("rows < undivided").select("parent"))
    unsplit_postings = postings.join(
        lists.join(to_split.toDF("bucket"), "bucket", "left_anti"), "bucket"
    )
    split_postings = sub_postings.join(
        sublists.join(to_split, "parent", "left_semi"), "bucket"
    )
    return unsplit_postings.select(output_cols).union(
        split_postings.select(output_cols)
    )


def _verify_candidates(
    tile: pa.RecordBatch, pairs: np.ndarray, settings: IndexSettings
) -> np.ndarray:
    candidates = pairs & (
        list_intersection_sizes(tile["pivots"]) >= settings.min_shared
    )
    candidate_indices = np.flatnonzero(candidates.any(axis=1))
    matrix = _to_scaled_matrix(tile["vector"].take(candidate_indices))
    norms = np.linalg.norm(matrix, axis=1)
    is_similar = np.triu(
        matrix @ matrix.T / np.outer(norms, norms) >= settings.threshold
    )
    candidates[np.ix_(candidate_indices, candidate_indices)] &= (
        is_similar | is_similar.T
    )
    return candidates
