"""Tests for the array helpers against pure-Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.arrays import (
    TokenizedTexts,
    flatten_bytes,
    merge_spans,
    rolling_reduce,
    remove_spans,
)
from tallyhouse.llm.documents import range_starts, with_range_id
from tallyhouse.llm.linking import intersection_sizes
from tests.llm import brute_force
from tests.llm.corpora import create_documents_df
from tests.support import collect_sorted_rows

TEXTS = st.lists(st.none() | st.text("aaaaaaab\x00é \n\x0b ", max_size=60), max_size=6)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_window_hashes_match_iff_windows_are_equal(texts, width):
    _, hashes = TokenizedTexts(pa.array(["skipped", *texts], pa.string())[1:]).windows(
        width
    )
    tokenized_texts = (tuple(brute_force.split_words(text)) for text in texts)
    windows = [
        window
        for words in tokenized_texts
        for window in brute_force.sliding_windows(words, width)
    ]
    pairs = set(zip(windows, hashes.tolist(), strict=True))
    assert len(pairs) == len(set(windows)) == len(set(hashes.tolist()))


@settings(deadline=None)
@given(st.lists(st.integers(0, 9)), st.integers(1, 12))
def test_rolling_minimum_matches_brute_force(values, width):
    actual = rolling_reduce(np.array(values, int), width, np.minimum)
    assert actual.tolist() == list(map(min, brute_force.sliding_windows(values, width)))


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 8), st.integers(1, 4))))
def test_merges_and_removes_spans_across_item_boundaries(spans):
    items, (starts, lengths) = [b"\0\1\2", b"", bytes(range(3, 12))], np.reshape(
        spans, (-1, 2)
    ).T
    merged = merge_spans(starts.astype(int), (starts + lengths).astype(int))
    covered = {start + offset for start, length in spans for offset in range(length)}
    assert remove_spans(*flatten_bytes(pa.array(items)), *merged).to_pylist() == [
        bytes(position for position in item if position not in covered)
        for item in items
    ]


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 12)), min_size=1, max_size=8))
def test_intersection_sizes_count_shared_distinct_values(lists):
    values = np.array([value for sublist in lists for value in sublist], int)
    actual = intersection_sizes(values, np.array(list(map(len, lists))))
    assert actual.tolist() == [
        [len({*left} & {*right}) for right in lists] for left in lists
    ]


def test_ranges_are_ordered_and_balanced_despite_document_size_skew(spark):
    rows = [(2**60 + i, "x" * (5000 if i < 200 else 50)) for i in range(3000)]
    docs = create_documents_df(spark, rows)
    ranged_df = with_range_id(docs, range_starts(docs, 100_000), "range")
    range_ids = [i for _, i in collect_sorted_rows(ranged_df, "doc_id", "range")]
    assert range_ids == sorted(range_ids)
    sizes_df = (
        ranged_df.selectExpr("range", "length(text) AS bytes")
        .groupBy("range")
        .sum("bytes")
    )
    assert max(size for _, size in collect_sorted_rows(sizes_df)) < 200_000
    assert len(range_starts(docs, 10_000, max_ranges=5)) <= 5
