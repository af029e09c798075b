"""End-to-end tests for the corpus pipeline. The credential used here is synthetic."""

import pytest

import corpus_pipeline
from tallyhouse.llm.documents import read_corpus_table
from tallyhouse.sources.scratch import materialize
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    needs_tokenizers,
    generate_text,
)
from tests.support import collect_sorted_rows

pytestmark = needs_tokenizers


def texts_of(docs):
    return dict(collect_sorted_rows(docs, "doc_id", "text"))


def test_pipeline_applies_every_stage(spark, data_dir):
    results = [read_corpus_table(spark, data_dir)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    *document_dfs, packed_df = results
    assert all(df.schema == document_dfs[0].schema for df in document_dfs)
    assert all(df.filter("n_chars <> length(text)").isEmpty() for df in document_dfs)
    original, filtered, deduped, substring_deduped, redacted = map(
        texts_of, document_dfs
    )

    labels = collect_sorted_rows(
        read_corpus_table(spark, data_dir, "labels"), "doc_id", "quality"
    )
    assert sum((doc_id in filtered) == label for doc_id, label in labels) >= 0.95 * len(
        labels
    )
    assert deduped.items() < filtered.items() < original.items()
    components = brute_force.find_connected_components(
        filtered, brute_force.find_jaccard_pairs(filtered)
    )
    assert set(deduped) == {min_id for min_id, _ in components.values()}
    expected_words = {
        doc_id: words
        for doc_id, words in brute_force.words_kept(deduped).items()
        if words
    }
    assert {
        doc_id: brute_force.split_words(text)
        for doc_id, text in substring_deduped.items()
    } == expected_words
    redacted_ids = {
        doc_id
        for doc_id in substring_deduped
        if redacted[doc_id] != substring_deduped[doc_id]
    }
    assert redacted_ids == {
        doc_id
        for doc_id, text in substring_deduped.items()
        if brute_force.basic_secrets(text)
    }
    assert redacted_ids and not any(map(brute_force.basic_secrets, redacted.values()))
    assert {doc_id for (doc_id,) in collect_sorted_rows(packed_df, "doc_id")} == set(
        redacted
    )
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir)
    ) == collect_sorted_rows(packed_df)


@pytest.mark.parametrize(
    ("name", "lost"),
    [
        ("jaccard_join", {0, 1, 2**63 - 1}),
        ("substring_dedup", {2**63 - 1}),
        ("secret_scan", set()),
        ("best_fit_packing", set()),
        ("quality_classifier", None),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, small_dir, name, lost):
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = [*EDGE_CASE_ROWS, (9, f"{generate_text(9, 50)} password=made-up")]
    docs = create_documents_df(spark, rows)
    result_df = materialize(stage(spark, docs, small_dir))
    dropped_ids = {doc_id for doc_id, _ in rows} - {
        doc_id for (doc_id,) in collect_sorted_rows(result_df, "doc_id")
    }
    assert lost is None or dropped_ids - {None} == lost
    if name != "best_fit_packing":
        assert result_df.columns == docs.columns
        assert set(collect_sorted_rows(result_df.drop("text"))) <= set(
            collect_sorted_rows(docs.drop("text"))
        )
    assert (
        collect_sorted_rows(stage(spark, create_documents_df(spark, []), small_dir))
        == []
    )
