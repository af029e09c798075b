"""Tests for fingerprint order independence, incremental updates, aggregation and similarity."""

import pytest

from tallyhouse.llm.fingerprints import (
    LANES,
    combine_fingerprints,
    fingerprint_documents,
    update_fingerprints,
)
from tallyhouse.sources.tables import create_local_df
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df
from tests.support import collect_sorted_rows


def collect_fingerprints(spark, *texts):
    result_df = fingerprint_documents(create_documents_df(spark, enumerate(texts)))
    return [
        fingerprint
        for _, fingerprint in collect_sorted_rows(result_df, "doc_id", "fingerprint")
    ]


def test_fingerprint_ignores_order_but_not_duplicates_or_spelling(spark):
    reordered, *others = collect_fingerprints(
        spark, "b\n\na\n", "a\nb", "a\na\nb", "a\nB", "a b", "ab"
    )
    assert reordered == others[0]
    assert len(set(others)) == len(others)


def test_incremental_update_matches_full_recompute(spark):
    old, new, only_c = collect_fingerprints(spark, "a\nb\nb", "b\nc\nd", "c")
    changes = [(1, old, "b\na", "d\nc"), (2, None, None, "c"), (3, only_c, "c", None)]
    schema = "doc_id long, fingerprint binary, deleted string, inserted string"
    updated_df = update_fingerprints(create_local_df(spark, changes, schema))
    assert collect_sorted_rows(updated_df) == [
        (1, new),
        (2, only_c),
        (3, bytes(2 * LANES)),
    ]


def test_combined_fingerprint_is_independent_of_document_boundaries(spark):
    rows = [
        ("one", "a\nb"),
        ("one", "c\na"),
        (None, "a"),
        (None, "c\nb\na"),
        (None, None),
    ]
    docs = create_local_df(spark, rows, "source string, text string")
    (expected,) = collect_fingerprints(spark, "a\na\nb\nc")
    combined_df = combine_fingerprints(fingerprint_documents(docs), "source")
    assert collect_sorted_rows(combined_df) == [(None, expected), ("one", expected)]


def test_similarity_approximates_fraction_of_shared_paragraphs(spark):
    versions = [
        "\n".join(map(str, range(start, start + 40))) for start in (0, 10, 20, 30, 40)
    ]
    rows = [
        (doc_id, versions[0], other) for doc_id, other in enumerate([*versions, None])
    ]
    docs = create_local_df(spark, rows, "doc_id long, text string, other string")
    actual = collect_sorted_rows(fingerprint_documents(docs, ["other"]))
    assert [row[2] for row in actual] == collect_fingerprints(spark, *versions, None)
    assert [row[3] for row in actual] == pytest.approx(
        [1, 0.75, 0.5, 0.25, 0, 0], abs=0.15
    )
    assert actual[0][3] == 1


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = collect_sorted_rows(
        fingerprint_documents(create_documents_df(spark, EDGE_CASE_ROWS)),
        "doc_id",
        "fingerprint",
        "id",
    )
    assert [row[2] for row in rows] == ["id"] * len(EDGE_CASE_ROWS)
    fingerprints = {doc_id: fingerprint for doc_id, fingerprint, _ in rows}
    assert fingerprints[-1] == fingerprints[0] == bytes(2 * LANES) != fingerprints[3]
    assert fingerprints[-(2**63)] == fingerprints[2**63 - 1] != fingerprints[None]
    assert collect_fingerprints(spark) == []
