"""Tests for secret scanning and its trigram index. All credentials here are fake."""

import re
from hashlib import sha256
from random import Random

import pytest
from tallyhouse.llm.secret_scan import (
    BASE_RULES,
    SecretRule,
    find_secrets,
    redact_secrets,
)
from tallyhouse.llm.trigram_index import build_trigram_index, build_trigram_query
from tallyhouse.sources.scratch import materialize
from tests.llm import brute_force
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, create_documents_df
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows

ACCESS_KEY = "AKIA" + "0" * 16
HEX = "0123456789abcdef" * 2
FRAGMENTS = [
    *"=: \"'é😀\nſK",
    "Token",
    "PASSWD",
    "api_key",
    "apikey",
    "secret",
    "AKIA",
    "abc",
    "X9",
]
FRAGMENTS += ["password=", ACCESS_KEY[:-1], HEX[:23], "token: "]


def collect_spans(secrets_df):
    rows = collect_sorted_rows(secrets_df, "doc_id", "secrets")
    return [
        (doc_id, [tuple(span.values()) for span in spans]) for doc_id, spans in rows
    ]


@pytest.mark.parametrize(
    ("pattern", "trigrams"),
    [
        ("AKIA[A-Z0-9]+", "aki kia"),
        ("a_?key", "_ke a_k ake key"),
        (r"(?i)(one|two)\d+(?:end)+", "end one two"),
        ("x[ab]y(maybe)*", "xay xby"),
        ("[0-9a-f]{24,}", None),
        ("long|ab", None),
        ("a[^b]c", None),
        (r"\p{Lu}abc", None),
        ("[a-z&&[^b]]cd", None),
    ],
)
def test_query_contains_only_required_trigrams(pattern, trigrams):
    query = build_trigram_query(pattern)
    assert (query and " ".join(sorted(query.trigrams()))) == trigrams


def test_edge_cases_and_near_misses_match_full_scan(spark):
    rng = Random(1)
    rows = [
        (doc_id, "".join(rng.choices(FRAGMENTS, k=doc_id % 25)))
        for doc_id in range(-700, -100)
    ]
    rows += [*EDGE_CASE_ROWS, (8, f"{LONG_TEXT} {ACCESS_KEY}"), (9, f"{HEX} " * 20_000)]
    rows += [
        (None, ACCESS_KEY),
        (10, "secret=token: abcdefg"),
        *[(11, f"token={HEX}")] * 2,
    ]
    secrets_df = find_secrets(create_documents_df(spark, rows), BASE_RULES)
    expected = [(doc_id, brute_force.basic_secrets(text)) for doc_id, text in rows]
    assert_same_rows(collect_spans(secrets_df), expected)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(secrets_df))


def test_verifies_only_candidates_from_materialized_index(spark):
    docs_df = create_documents_df(
        spark, [(doc_id, f"é {ACCESS_KEY} {HEX}") for doc_id in (63, 64)]
    )
    index_df = materialize(build_trigram_index(docs_df.where("doc_id = 63")))
    assert collect_spans(find_secrets(docs_df, index=index_df)) == [
        (63, [("access", 2, 22), ("hex", 23, 55)]),
        (64, [("hex", 23, 55)]),
    ]


def test_ties_are_broken_by_rule_order(spark):
    rules = [SecretRule("long", "[a-z]+"), SecretRule("brief", "[a-z]{2}")]
    secrets_df = find_secrets(create_documents_df(spark, [(1, "abc")]), rules)
    assert collect_spans(secrets_df) == [(1, [("long", 0, 3), ("brief", 0, 2)])]


def test_redacts_all_secrets_and_preserves_other_content(spark):
    texts = [
        f"é😀 {ACCESS_KEY}\nghp_{'Z' * 36}.",
        f'a token = "{HEX}" b',
        "a  token",
        None,
    ]
    docs_df = create_documents_df(spark, enumerate(texts))
    redacted_df = redact_secrets(docs_df, placeholder="#")
    assert sorted(redacted_df.columns) == sorted(docs_df.columns)
    expected = ["é😀 #\n#.", 'a token = "#" b', *texts[2:]]
    assert collect_sorted_rows(redacted_df, "doc_id", "text", "block") == [
        (doc_id, text, "block") for doc_id, text in enumerate(expected)
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(redact_secrets(create_documents_df(spark, []))) == []
