"""Near-duplicate detection using a chosen-path similarity join on word shingles.

Implements Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each
shingle set is represented by a MinHash signature. A repetition starts with all sets in one bucket
and recursively splits on a few randomly chosen signature positions, so similar sets tend to share a
bucket. Buckets that are small or already homogeneous are compared by brute force. Repetitions are
added until a pair at the similarity threshold is found with the target probability.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tallyhouse.llm.arrays import (
    TokenizedTexts,
    lengths_to_offsets,
    mix64,
    rolling_reduce,
    element_indices,
)
from tallyhouse.llm.documents import (
    deterministic_rand,
    select_texts_with_id,
    hint_shuffle_hash,
)
from tallyhouse.llm.linking import (
    BLOCK_SIZE,
    assign_clusters,
    deal_into_tiles,
    deduplicate_by_digest,
    link_tiles,
    intersection_sizes,
    filter_tile_candidates,
)
from tallyhouse.llm.tasks import Columns, map_slices
from tallyhouse.sources.scratch import (
    materialize,
    materialize_with_metrics,
    stored_result,
)

NUM_MINHASHES = 64
_BLOCK_SHINGLES = 400_000
_USUAL_DEPTH = 6
_MAX_BROADCAST_PATHS = 1_000_000
_SKETCH_MISS_RATE = 1e-5
_SAMPLING_SLICE_BYTES = 256 << 10
_SAMPLE_MULTIPLIERS = mix64(np.arange(1, NUM_MINHASHES + 1, dtype=np.uint64)) | 1
_SIGNATURE_SCHEMA = (
    "id long, digest binary, size long, samples array<int>, low long, high long"
)


@dataclass(frozen=True)
class JoinSettings:
    """Similarity join settings.

    `recall` is the minimum probability of finding a matching pair. `small_bucket` only affects
    performance.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.99
    small_bucket: int = 250
    block_members: int = BLOCK_SIZE

    def __post_init__(self):
        if not (0.3 <= self.threshold <= 1 and 0 < self.recall <= 0.9999):
            raise ValueError(
                "The threshold must be from 0.3 to 1, and the recall at most 0.9999."
            )


@stored_result
def near_duplicate_classes(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `class_id`, `n_links` and `kept` per document.

    Two documents are linked if the Jaccard similarity of their word shingle sets meets the
    threshold. Every link is verified against the full texts. A cluster is a connected component of
    these links. Its `class_id` is its minimum `doc_id`, and that document is marked as `kept`.

    Words are not normalized. A text shorter than the shingle width forms a single shingle, so all
    texts without words, including nulls, are duplicates of each other. Duplicate rows are returned
    once.
    """
    texts = select_texts_with_id(docs)
    minhash_fn = partial(_compute_minhash_signatures, width=settings.shingle_words)
    members, signatures = deduplicate_by_digest(
        map_slices(texts, minhash_fn, _SIGNATURE_SCHEMA, _SAMPLING_SLICE_BYTES)
    )
    buckets = _united_buckets(_build_chosen_paths(signatures, settings), settings)
    tiles = deal_into_tiles(buckets, signatures.select("id", "copies", "low", "high"))
    sketch_filter = partial(
        _filter_by_sketch_distance, most_apart=_sketch_cutoff(settings.threshold)
    )
    candidates = filter_tile_candidates(tiles, sketch_filter).drop("low", "high")
    links = link_tiles(
        texts.withColumnRenamed("doc_id", "id").join(
            hint_shuffle_hash(candidates), "id"
        ),
        partial(_filter_by_jaccard, settings=settings),
    )
    return assign_clusters(members, links).selectExpr(
        "id AS doc_id", "class_id", "n_links", "id = class_id AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep one document per near-duplicate cluster, preserving all columns."""
    canonical_ids = hint_shuffle_hash(
        near_duplicate_classes(docs, settings).filter("kept").select("doc_id")
    )
    return docs.join(
        canonical_ids, docs["doc_id"] == canonical_ids["doc_id"], "left_semi"
    ).dropDuplicates(["doc_id"])


def required_repetitions(settings: JoinSettings, depth: int) -> int:
    """Return the repetitions needed for the target recall at the threshold with up to `depth` splits."""
    extra_branch_prob, min_branches = math.modf(1 / settings.threshold)
    agreement, collision_prob = np.arange(NUM_MINHASHES + 1) / NUM_MINHASHES, 1.0
    for _ in range(depth):
        miss_prob = 1 - agreement * collision_prob
        collision_prob = 1 - miss_prob**min_branches * (
            1 - extra_branch_prob + extra_branch_prob * miss_prob
        )
    pmf = _binomial_pmf(settings.threshold)
    max_miss_rate = 1 - settings.recall - _SKETCH_MISS_RATE
    return next(
        reps for reps in count(1) if pmf @ (1 - collision_prob) ** reps <= max_miss_rate
    )


def _build_chosen_paths(signatures: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return a row for each set and each `path` it follows, at every `depth`.

    All repetitions are processed together, and more are added if splitting exceeds the planned
    depth. The extra repetitions only include sets that exceeded that depth, because any pair
    involving another set has already had enough repetitions.
    """
    roots = signatures.select("id", "size", "low", "samples", F.lit(0).alias("depth"))
    passes = []
    pending = []
    started_reps = 0
    depth = _USUAL_DEPTH
    while True:
        required_reps = required_repetitions(settings, depth)
        if required_reps > started_reps:
            seeds = F.explode(
                F.expr(f"sequence({started_reps}L, {required_reps - 1}L)")
            )
            pending.append(
                _extend_paths(roots.withColumn("path", seeds), settings.threshold)
            )
        passes.append(reduce(DataFrame.union, pending))
        nodes_to_split = _find_nodes_to_split(passes[-1], settings)
        if nodes_to_split is None:
            break
        children, metrics = materialize_with_metrics(
            _extend_paths(nodes_to_split, settings.threshold), depth=F.max("depth")
        )
        if depth == _USUAL_DEPTH < metrics["depth"]:
            roots = materialize(roots.join(children, "id", "left_semi"))
        pending = [children]
        started_reps = required_reps
        depth = max(depth, metrics["depth"])
    return reduce(DataFrame.union, passes)


def _united_buckets(nodes: DataFrame, settings: JoinSettings) -> DataFrame:
    """Merge overlapping leaf buckets for brute-force comparison.

    Returns `id`, `bucket` and `blocks` for each member of each bucket.

    Every repetition rediscovers the same near-duplicate group, minus a few members. These buckets
    are merged if they share the same minimum-hash member, which happens with probability equal to
    their Jaccard similarity. This avoids most redundant comparisons without losing any pairs.
    """
    leaves = materialize(
        _summarize_buckets(nodes, settings)
        .filter("NOT crowded")
        .select("path", "bucket")
    )
    memberships = materialize(
        nodes.join(leaves, "path").select("id", "size", "bucket").distinct()
    )
    num_members = F.count("*")
    num_blocks = F.greatest(
        num_members / settings.block_members, F.sum("size") / _BLOCK_SHINGLES
    )
    block_counts = memberships.groupBy("bucket").agg(
        F.least(F.ceil(num_blocks), num_members).alias("blocks")
    )
    return memberships.join(materialize(block_counts), "bucket")


def _extend_paths(nodes: DataFrame, threshold: float) -> DataFrame:
    """Branch each path on an average of 1 / threshold MinHash values, selected by hashing the path."""
    num_branches = F.floor(1 / threshold + deterministic_rand("path")).cast("int")
    sample_index = F.pmod(F.xxhash64("path", "branch"), F.lit(NUM_MINHASHES)).cast(
        "int"
    )
    child_path = F.xxhash64("path", "branch", F.get("samples", sample_index))
    return (
        nodes.withColumn("branch", F.explode(F.sequence(F.lit(1), num_branches)))
        .withColumns({"path": child_path, "depth": F.col("depth") + 1})
        .drop("branch")
    )


def _find_nodes_to_split(nodes: DataFrame, settings: JoinSettings) -> DataFrame | None:
    """Return the nodes that need another split, or None. Small path sets are broadcast."""
    paths = _summarize_buckets(nodes, settings).filter("crowded").select("path")
    collected_paths = paths.limit(_MAX_BROADCAST_PATHS + 1).toArrow()
    if not len(collected_paths):
        return None
    if len(collected_paths) <= _MAX_BROADCAST_PATHS:
        paths = F.broadcast(nodes.sparkSession.createDataFrame(collected_paths))
    else:
        paths = materialize(paths)
    return nodes.join(paths, "path", "left_semi").select(nodes.columns)


def _summarize_buckets(nodes: DataFrame, settings: JoinSettings) -> DataFrame:
    """Summarize paths shared by multiple sets, flagging those that need a split as `crowded`.

    Splitting cannot separate a large bucket of near-duplicates, so these are detected by comparing
    two randomly sampled members. Their bucket id is the minimum member hash. Mixed buckets have
    little overlap and merging them would only add candidate pairs, so they share an id only if
    they have identical members.
    """
    num_members = F.count("*")
    sampling_key = F.xxhash64("id", "path")
    hamming_distance = F.bit_count(
        F.min_by("low", sampling_key).bitwiseXOR(F.max_by("low", sampling_key))
    )
    is_mixed = 1 - 2 * hamming_distance / NUM_MINHASHES < 0.9 * settings.threshold
    id_hash = F.xxhash64("id")
    return (
        nodes.groupBy("path")
        .agg(
            num_members.alias("members"),
            F.when(is_mixed, F.bit_xor(id_hash))
            .otherwise(F.min(id_hash))
            .alias("bucket"),
            ((num_members > settings.small_bucket) & is_mixed).alias("crowded"),
        )
        .filter("members > 1")
    )


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened shingle hashes and the count per text, padding short texts to `width`."""
    words = TokenizedTexts(texts)
    padding_rows, _ = element_indices(np.maximum(width - words.counts, 0))
    hashes = rolling_reduce(
        np.insert(words.hashes(), words.bounds[1:][padding_rows], 1), width
    )
    lengths = np.maximum(words.counts, width)
    row_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        hashes[row_indices[: len(hashes)] == row_indices[width - 1 :]],
        lengths - width + 1,
    )


def _compute_minhash_signatures(batch: pa.RecordBatch, width: int) -> Columns:
    """Compute each text's MinHash signature and a 2-bit MinHash sketch packed into two longs."""
    shingles, counts = _hash_shingles(batch["text"], width)
    offsets = lengths_to_offsets(counts)
    minhashes = [
        np.minimum.reduceat(shingles * factor, offsets[:-1])
        for factor in _SAMPLE_MULTIPLIERS
    ]
    samples = mix64(np.stack(minhashes, axis=1)).astype(np.int32)
    digests = [
        xxh3_128_digest(shingles[start:stop]) for start, stop in pairwise(offsets)
    ]
    signatures = pa.FixedSizeListArray.from_arrays(samples.ravel(), NUM_MINHASHES)
    low, high = (
        np.packbits(samples & bit, axis=1).view(np.int64).ravel() for bit in (1, 2)
    )
    return [batch["doc_id"], digests, counts, signatures, low, high]


def _binomial_pmf(p: float) -> np.ndarray:
    """Return the binomial PMF for `NUM_MINHASHES` trials with success probability `p`."""
    successes = np.arange(NUM_MINHASHES + 1)
    coefficients = np.array([math.comb(NUM_MINHASHES, k) for k in successes], float)
    return coefficients * p**successes * (1 - p) ** (NUM_MINHASHES - successes)


def _sketch_cutoff(threshold: float) -> int:
    """Return the sketch Hamming distance cutoff that limits false negatives to `_SKETCH_MISS_RATE`."""
    cdf = _binomial_pmf(0.75 * (1 - threshold)).cumsum()
    return int(np.searchsorted(cdf, 1 - _SKETCH_MISS_RATE))


def _filter_by_sketch_distance(
    tile: pa.RecordBatch, pairs: np.ndarray, most_apart: int
) -> np.ndarray:
    low, high = (tile[name].to_numpy().view(np.uint64) for name in ("low", "high"))
    return pairs & (
        np.bitwise_count(low[:, None] ^ low | high[:, None] ^ high) <= most_apart
    )


def _filter_by_jaccard(
    tile: pa.RecordBatch, pairs: np.ndarray, settings: JoinSettings
) -> np.ndarray:
    intersections = intersection_sizes(
        *_hash_shingles(tile["text"], settings.shingle_words)
    )
    sizes = intersections.diagonal()
    return pairs & (
        intersections / (sizes[:, None] + sizes - intersections) >= settings.threshold
    )
