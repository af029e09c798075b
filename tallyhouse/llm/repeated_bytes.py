"""Exact substring deduplication: remove long repeated byte strings using a sparse suffix array.

Sorting all suffixes would shuffle many times the corpus size. Instead, each fixed-length window
gets an *anchor*: the start of its minimizer, the quarter-length substring with the smallest hash.
This depends only on the window's bytes, so identical windows have identical anchors. About 150
adjacent 400-byte windows share an anchor, and together they form an *excerpt*. Only suffixes at
recurring anchors are sorted, bucketed by the anchor's bytes. Two excerpts contain a duplicate if
their match lengths before the anchor and after it (from the suffix array) total at least a window.
"""

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.arrays import (
    flatten_bytes,
    merge_spans,
    run_offsets,
    rolling_reduce,
    element_indices,
    remove_spans,
)
from tallyhouse.llm.documents import select_texts_with_id, hint_shuffle_hash
from tallyhouse.llm.suffix_sorting import common_prefix_length, sort_suffixes
from tallyhouse.llm.tasks import Columns, map_slices, map_whole_groups
from tallyhouse.sources.scratch import materialize, materialize_with_metrics

WINDOW_BYTES = 400
BUCKET_SUFFIXES = 20_000
_NARROWING_FACTOR = 4
_ANCHOR_SLICE_BYTES = 96 << 10

# `lead` is the byte offset of the anchor within its excerpt.
_POSITION_COLUMNS = ("start", "lead", "length")
_EXCERPT_SCHEMA = (
    "bucket long, digest long, doc_id long, start int, lead int, length int"
)
_RESULT_SCHEMA = """
    doc_id long, n_bytes long, kept binary, spans array<struct<start: long, end: long>>
"""


def remove_repeated_bytes(
    docs: DataFrame, window: int = WINDOW_BYTES, bucket_suffixes: int = BUCKET_SUFFIXES
) -> DataFrame:
    """Remove every substring of `window` bytes that occurs more than once in the corpus.

    Texts are compared as UTF-8 bytes. Duplicates are detected on the original input and all their
    occurrences are removed, including overlapping ones within a document. Returns `doc_id`, the
    original length `n_bytes`, the `kept` bytes (which may end mid-character) and the maximal
    removed `spans` as half-open [`start`, `end`) ranges.

    Nothing is removed from null texts or texts shorter than the window, and duplicate input rows
    produce duplicate output rows. Buckets with more than `bucket_suffixes` distinct excerpts are
    split, which affects only performance.
    """
    texts = select_texts_with_id(docs)
    find_excerpts = partial(_find_excerpts, window=window)
    excerpts = _drop_singleton_buckets(
        map_slices(texts, find_excerpts, _EXCERPT_SCHEMA, _ANCHOR_SLICE_BYTES)
    )
    band = _windows_per_anchor(window)
    while True:
        distinct_excerpts = materialize(_deduplicate_excerpts(excerpts))
        bucket_sizes = distinct_excerpts.groupBy("bucket").count()
        skewed_buckets, metrics = materialize_with_metrics(
            bucket_sizes.filter(F.col("count") > bucket_suffixes), buckets=F.count("*")
        )
        if not metrics["buckets"] or band == 1:
            break
        band = -(band // -_NARROWING_FACTOR)
        rebucketed = map_slices(
            _with_positions(
                texts,
                excerpts.join(skewed_buckets, "bucket", "left_semi"),
                *_POSITION_COLUMNS,
            ),
            partial(_split_excerpts_into_bands, window=window, band=band),
            _EXCERPT_SCHEMA,
        )
        unskewed = excerpts.join(skewed_buckets, "bucket", "left_anti")
        excerpts = materialize(
            unskewed.unionByName(_drop_singleton_buckets(rebucketed))
        )

    suffixes = map_slices(
        _with_positions(
            texts, distinct_excerpts, *_POSITION_COLUMNS, "bucket", "digest", "copies"
        ),
        _extract_excerpts,
        "bucket long, digest long, copies long, lead int, excerpt binary",
    )
    match_lengths = map_whole_groups(
        suffixes,
        "bucket",
        partial(_find_repeats_around_anchors, window=window),
        "bucket long, digest long, before int, after int",
    )
    repeated_spans = excerpts.join(match_lengths, ["bucket", "digest"]).selectExpr(
        "doc_id", "start + lead - before AS start", "before + after AS length"
    )
    texts_with_spans = _with_positions(
        texts, repeated_spans, "start", "length", how="left"
    )
    return map_slices(texts_with_spans, _remove_repeats, _RESULT_SCHEMA)


def _windows_per_anchor(window: int) -> int:
    return window - max(window // 4, 1) + 1


def _drop_singleton_buckets(excerpts: DataFrame) -> DataFrame:
    """Keep only the excerpts whose bucket has more than one row."""
    excerpts = materialize(excerpts)
    shared_buckets = materialize(
        excerpts.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    candidates = excerpts.join(shared_buckets, "bucket", "left_semi")
    return materialize(candidates.repartition("doc_id").distinct())


def _deduplicate_excerpts(excerpts: DataFrame) -> DataFrame:
    """Keep one row per distinct excerpt with its count in `copies`, so each is sorted only once."""
    return (
        excerpts.groupBy("bucket", "digest")
        .agg(
            F.count("*").alias("copies"),
            F.min(F.struct("doc_id", *_POSITION_COLUMNS)).alias("example"),
        )
        .select("bucket", "digest", "copies", "example.*")
    )


def _with_positions(
    texts: DataFrame, spans: DataFrame, *fields: str, how: str = "inner"
) -> DataFrame:
    """Collect `fields` of `spans` into a `places` array per document and join it to the texts."""
    positions = spans.groupBy("doc_id").agg(
        F.collect_list(F.struct(*fields)).alias("places")
    )
    return texts.join(hint_shuffle_hash(positions), "doc_id", how)


def _flatten_positions(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Flatten `places` into row indices and field arrays, dropping out-of-bounds spans."""
    positions = batch["places"].flatten()
    rows, _ = element_indices(batch["places"].value_lengths().fill_null(0).to_numpy())
    fields = {name: positions.field(name).to_numpy() for name in positions.type.names}
    in_bounds = (
        fields["start"] + fields["length"]
        <= pc.binary_length(batch["text"]).to_numpy()[rows]
    )
    return rows[in_bounds], {name: values[in_bounds] for name, values in fields.items()}


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seeds: np.ndarray
):
    content = memoryview(data)
    spans = zip(
        starts.tolist(), (starts + lengths).tolist(), seeds.tolist(), strict=True
    )
    digests = (
        xxh3_64_intdigest(content[start:stop], seed) for start, stop, seed in spans
    )
    return np.fromiter(digests, np.uint64).view(np.int64)


def _find_excerpts(batch: pa.RecordBatch, window: int) -> Columns:
    data, offsets = flatten_bytes(batch["text"])
    n_candidates = _windows_per_anchor(window)
    hashes = rolling_reduce(data.astype(np.uint64), window - n_candidates + 1)
    hash_position_keys = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    minimizers = rolling_reduce(hash_position_keys, n_candidates, np.minimum)
    text_boundaries = np.concatenate([offsets, offsets - window + 1]).clip(
        0, len(minimizers)
    )
    split_points = np.union1d(run_offsets(minimizers), text_boundaries)
    starts = split_points[:-1]
    lengths = np.diff(split_points) + window - 1
    rows = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts + window <= offsets[rows + 1]
    starts = starts[in_bounds]
    lengths = lengths[in_bounds]
    rows = rows[in_bounds]
    anchors = (minimizers[starts] & 0xFFFFFFFF).astype(np.int64)
    buckets = hashes[anchors].view(np.int64)
    leads = anchors - starts
    digests = _hash_spans(data, starts, lengths, leads)
    return [
        buckets,
        digests,
        batch["doc_id"].take(rows),
        starts - offsets[rows],
        leads,
        lengths,
    ]


def _split_excerpts_into_bands(
    batch: pa.RecordBatch, window: int, band: int
) -> Columns:
    """Split excerpts into bands by the distance from each window's start to the anchor.

    All windows in a band overlap in a region longer than the anchor. Identical windows have
    identical overlap regions, so the region serves as a finer-grained bucket key. For a
    single-window band, the region is the whole window.
    """
    data, offsets = flatten_bytes(batch["text"])
    rows, positions = _flatten_positions(batch)
    max_leads = positions["lead"]
    min_leads = positions["lead"] - (positions["length"] - window)
    parents, band_indices = element_indices(max_leads // band - min_leads // band + 1)
    rows = rows[parents]
    anchors = offsets[rows] + (positions["start"] + max_leads)[parents]
    low = (min_leads[parents] // band + band_indices) * band
    high = np.minimum(low + band, _windows_per_anchor(window)) - 1
    buckets = _hash_spans(data, anchors - low, window - (high - low), low)
    leads = np.minimum(high, max_leads[parents])
    starts = anchors - leads
    lengths = window + leads - np.maximum(low, min_leads[parents])
    digests = _hash_spans(data, starts, lengths, leads)
    return [
        buckets,
        digests,
        batch["doc_id"].take(rows),
        starts - offsets[rows],
        leads,
        lengths,
    ]


def _extract_excerpts(batch: pa.RecordBatch) -> Columns:
    data, offsets = flatten_bytes(batch["text"])
    rows, positions = _flatten_positions(batch)
    content = data.tobytes()
    starts = offsets[rows] + positions["start"]
    spans = zip(starts.tolist(), (starts + positions["length"]).tolist(), strict=True)
    fields = (positions[name] for name in ("bucket", "digest", "copies", "lead"))
    return [*fields, [content[start:stop] for start, stop in spans]]


def _find_repeats_around_anchors(batch: pa.RecordBatch, window: int) -> Columns:
    """Count the bytes `before` and `after` each excerpt's anchor that lie in repeated windows."""
    # Duplicate input rows emit the same excerpts again; deduplicate them to avoid false matches.
    keys = np.stack([batch["bucket"].to_numpy(), batch["digest"].to_numpy()])
    order = np.lexsort(keys)
    batch = batch.take(order[run_offsets(*keys[:, order])[:-1]])
    excerpts = list(
        zip(
            batch["excerpt"].to_pylist(), batch["lead"].to_numpy().tolist(), strict=True
        )
    )
    suffixes = [excerpt[lead:] for excerpt, lead in excerpts]
    reversed_prefixes = [excerpt[:lead][::-1] for excerpt, lead in excerpts]
    has_duplicate = batch["copies"].to_numpy() > 1
    before, after = (
        (has_duplicate * list(map(len, parts))).tolist()
        for parts in (reversed_prefixes, suffixes)
    )
    for i, j, match_after in _longest_common_prefix_pairs(
        suffixes, reversed_prefixes, window - max(map(len, reversed_prefixes))
    ):
        match_before = common_prefix_length(reversed_prefixes[i], reversed_prefixes[j])
        if match_before + match_after >= window:
            for index in (i, j):
                before[index] = max(before[index], match_before)
                after[index] = max(after[index], match_after)
    repeated = np.flatnonzero(after)
    columns = batch["bucket"].to_numpy(), batch["digest"].to_numpy(), before, after
    return [np.asarray(column)[repeated] for column in columns]


def _longest_common_prefix_pairs(
    suffixes: list[bytes], reversed_prefixes: list[bytes], min_lcp: int
) -> Iterator[tuple[int, int, int]]:
    """Yield candidate suffix index pairs with their longest common prefix (LCP) length.

    The pairs include every suffix's best match at each length. Adjacent suffix array intervals are
    merged in descending LCP order. Each entry of the smaller interval is inserted into the larger,
    sorted by the reversed bytes before its anchor, and paired with its two neighbours there, so n
    suffixes yield O(n log n) pairs.
    """
    order = sort_suffixes(suffixes)
    lcp = [common_prefix_length(suffixes[i], suffixes[j]) for i, j in pairwise(order)]
    boundaries = [position for position, length in enumerate(lcp) if length >= min_lcp]
    intervals = [
        (rank, rank, [(reversed_prefixes[i], i)]) for rank, i in enumerate(order)
    ]
    for boundary in sorted(boundaries, key=lcp.__getitem__, reverse=True):
        (first, _, left), (_, last, right) = (
            intervals[boundary],
            intervals[boundary + 1],
        )
        smaller, larger = (left, right) if len(left) < len(right) else (right, left)
        for entry in smaller:
            position = bisect_left(larger, entry)
            for _, neighbour in larger[max(position - 1, 0) : position + 1]:
                yield entry[1], neighbour, lcp[boundary]
            larger.insert(position, entry)
        intervals[first] = intervals[last] = first, last, larger


def _remove_repeats(batch: pa.RecordBatch) -> Columns:
    data, offsets = flatten_bytes(batch["text"])
    rows, positions = _flatten_positions(batch)
    # Pad each text by one byte so that spans from adjacent texts are not merged.
    padded_offsets = offsets + np.arange(len(offsets))
    starts = padded_offsets[rows] + positions["start"]
    starts, stops = merge_spans(starts, starts + positions["length"])
    rows = np.searchsorted(padded_offsets, starts, "right") - 1
    spans = pa.ListArray.from_arrays(
        np.searchsorted(starts, padded_offsets).astype(np.int32),
        pa.StructArray.from_arrays(
            [starts - padded_offsets[rows], stops - padded_offsets[rows]],
            ["start", "end"],
        ),
    )
    cleaned = remove_spans(data, offsets, starts - rows, stops - rows)
    return [batch["doc_id"], np.diff(offsets), cleaned, spans]
