"""Tests for phrase- and byte-level deduplication against brute-force reference implementations."""

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.repeated_bytes import remove_repeated_bytes
from tallyhouse.llm.repeated_phrases import remove_repeated_phrases
from tallyhouse.llm.suffix_sorting import SHALLOW_BYTES, sort_suffixes
from tests.llm import brute_force
from tests.llm.corpora import (
    NON_NULL_ID_ROWS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
)
from tests.support import get_physical_plan, collect_sorted_rows

OVERLAPPING_ROWS = [
    (6, f"{generate_text(6, 30)} {LONG_TEXT[-900:]} {generate_text(7, 30)}"),
    (7, LONG_TEXT[3:]),
]


def generate_repetitive_texts(
    seed: int, num_docs: int, max_slice_length: int
) -> list[tuple[int, str]]:
    """Generate documents from random words, repeated tokens and overlapping slices of shared passages."""
    rng = Random(seed)
    shared_passages = [generate_text(seed + i, max_slice_length // 3) for i in range(3)]

    def generate_fragment():
        passage = rng.choice(shared_passages)
        start = rng.randrange(max_slice_length)
        excerpt = passage[start : start + rng.randrange(max_slice_length)]
        repeated_tokens = rng.choice(["a ", "ab", "a b "]) * rng.randrange(
            max_slice_length // 5
        )
        return rng.choice(
            [
                excerpt,
                excerpt,
                repeated_tokens,
                generate_text(rng.random(), rng.randrange(9)),
            ]
        )

    doc_ids = rng.sample(range(-500, 500), num_docs)
    return [
        (doc_id, " ".join(generate_fragment() for _ in range(rng.randrange(6))))
        for doc_id in doc_ids
    ]


def assert_phrases_removed(result_df, rows, window):
    expected_words = brute_force.words_kept(dict(rows), window)
    word_counts = {doc_id: len(brute_force.split_words(text)) for doc_id, text in rows}
    assert [
        (doc_id, brute_force.split_words(text), n_words, n_removed)
        for doc_id, text, n_words, n_removed in collect_sorted_rows(
            result_df, "doc_id", "text", "n_words", "n_removed"
        )
    ] == sorted(
        (
            key,
            expected_words[key],
            word_counts[key],
            word_counts[key] - len(expected_words[key]),
        )
        for key, _ in rows
    )


def assert_bytes_removed(result_df, rows, window):
    expected = brute_force.bytes_kept(dict(rows), window)
    assert [
        (*row, [(span["start"], span["end"]) for span in spans])
        for *row, spans in collect_sorted_rows(result_df)
    ] == sorted(
        (doc_id, len((text or "").encode()), *expected[doc_id]) for doc_id, text in rows
    )


@pytest.mark.parametrize(
    ("window", "shard_bytes"), [(13, 4000), (13, 1 << 20), (3, 9000)]
)
def test_phrase_removal_matches_brute_force_across_shard_sizes(
    spark, window, shard_bytes
):
    rows = generate_repetitive_texts(window, 300, 400)
    result_df = remove_repeated_phrases(
        create_documents_df(spark, rows), window, shard_bytes
    )
    assert_phrases_removed(result_df, rows, window)


def test_keeps_phrase_in_first_document_and_preserves_other_whitespace(spark):
    rows = [(2, " keep\n\nthis a\tb\nc  and  that a b c"), (1, "a b c a b c")]
    docs_df = create_documents_df(spark, [*rows, (3, "A b c"), (4, None)])
    result_df = remove_repeated_phrases(docs_df, 3)
    assert sorted(result_df.columns) == sorted(docs_df.columns)
    assert collect_sorted_rows(result_df, "doc_id", "text", "n_removed", "shard") == [
        (1, "a b c a b c", 0, "shard"),
        (2, " keep\n\nthis and  that ", 6, "shard"),
        (3, "A b c", 0, "shard"),
        (4, None, 0, "shard"),
    ]


@pytest.mark.parametrize(
    ("window", "bucket_suffixes"), [(400, 20_000), (40, 20_000), (21, 3)]
)
def test_byte_removal_matches_brute_force_even_when_skewed_buckets_are_split(
    spark, window, bucket_suffixes
):
    rows = generate_repetitive_texts(window, 150, 3 * window)
    result_df = remove_repeated_bytes(
        create_documents_df(spark, rows), window, bucket_suffixes
    )
    assert_bytes_removed(result_df, rows, window)


def test_byte_removal_requires_full_window_within_one_document(spark):
    full_match, short_match, split_match = (
        generate_text(seed, 200).encode().decode("ascii", "ignore")
        for seed in (1, 2, 3)
    )
    texts = [
        f"<{full_match[:400]}>",
        f"[{full_match[:400]}]",
        f"<{short_match[:399]}>",
        f"[{short_match[:399]}]",
    ]
    texts += [split_match[:600], split_match[:300], split_match[300:600]]
    actual = collect_sorted_rows(
        remove_repeated_bytes(create_documents_df(spark, enumerate(texts))),
        "doc_id",
        "kept",
    )
    assert [kept_bytes.decode() for _, kept_bytes in actual] == ["<>", "[]", *texts[2:]]


def test_edge_case_rows_match_brute_force(spark):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS + OVERLAPPING_ROWS)
    rows = NON_NULL_ID_ROWS + OVERLAPPING_ROWS
    assert_phrases_removed(remove_repeated_phrases(docs_df), rows, 13)
    assert_bytes_removed(remove_repeated_bytes(docs_df), rows, 400)


@pytest.mark.parametrize("remove", [remove_repeated_phrases, remove_repeated_bytes])
def test_empty_input_returns_no_rows_and_shuffle_is_reused(spark, small_dir, remove):
    assert collect_sorted_rows(remove(create_documents_df(spark, []))) == []
    result_df = remove(spark.read.parquet(f"{small_dir}/documents.parquet"))
    result_df.collect()
    assert "ReusedExchange" in get_physical_plan(result_df)


@pytest.mark.parametrize("remove", [remove_repeated_phrases, remove_repeated_bytes])
def test_duplicate_ids_with_different_texts_stay_separate_rows(spark, remove):
    rows = [(1, generate_text(1, 200)), (2, generate_text(1, 200)), (2, "short")]
    assert collect_sorted_rows(remove(create_documents_df(spark, rows)), "doc_id") == [
        (1,),
        (2,),
        (2,),
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([0, 5, SHALLOW_BYTES, 90]), st.text("ab\0", max_size=6)
        )
    )
)
def test_deep_shallow_sort_matches_builtin_sort(suffix_specs):
    suffixes = [
        b"a" * prefix_length + tail.encode() for prefix_length, tail in suffix_specs
    ]
    assert sort_suffixes(suffixes) == sorted(
        range(len(suffixes)), key=suffixes.__getitem__
    )
