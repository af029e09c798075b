"""Tests for text and vector near-duplicate detection against an all-pairs comparison."""

import math
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tallyhouse.llm import embedding_dedup, jaccard_join
from tallyhouse.llm.embedding_dedup import (
    IndexSettings,
    measure_recall,
    near_duplicate_vectors,
)
from tallyhouse.llm.jaccard_join import (
    JoinSettings,
    near_duplicate_classes,
    required_repetitions,
)
from tallyhouse.sources.tables import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
)
from tests.support import collect_sorted_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>, id string, digest string"


def compute_expected_clusters(texts):
    components = brute_force.find_connected_components(
        sorted(texts), brute_force.find_jaccard_pairs(texts)
    )
    return [
        (doc_id, min_id, degree, doc_id == min_id)
        for doc_id, (min_id, degree) in components.items()
    ]


def create_vectors_df(spark, rows):
    return create_local_df(
        spark, [(*row, None, "clash") for row in rows], VECTOR_SCHEMA
    ).repartition(3)


def generate_vectors_at_cosine(random, unit_vectors, cosine):
    """Generate one vector per unit vector with exactly the given cosine similarity to it."""
    orthogonal = random.normal(size=unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def track_bucket_membership_counts(monkeypatch, module):
    """Return a list that records the bucket membership count of each `deal_into_tiles` call."""
    membership_counts = []
    original_fn = module.deal_into_tiles

    def record_count(memberships_df, rows):
        membership_counts.append(memberships_df.count())
        return original_fn(memberships_df, rows)

    monkeypatch.setattr(module, "deal_into_tiles", record_count)
    return membership_counts


def test_clusters_edge_case_rows_transitive_chains_and_threshold_pairs(spark):
    words = [f"w{i}" for i in range(200)]
    texts = {
        10 + step: " ".join(words[10 * step : 10 * step + 94]) for step in range(6)
    }
    texts |= {
        20: " ".join(words[150:164]),
        21: "\n".join(words[150:162]),
        22: "two\nwords",
    }
    texts |= {
        23: " ".join(words[180:193]),
        24: " ".join(words[180:191]),
        25: LONG_TEXT[9000:],
    }
    actual = collect_sorted_rows(
        near_duplicate_classes(
            create_documents_df(spark, [*EDGE_CASE_ROWS, *texts.items()])
        )
    )
    assert actual == compute_expected_clusters(EDGE_CASE_TEXTS | texts)
    cluster_ids = dict(row[:2] for row in actual)
    assert [cluster_ids[doc_id] for doc_id in (1, 15, 21, 22, 24, 25)] == [
        -1,
        10,
        20,
        2,
        24,
        3,
    ]


def test_splits_skewed_groups_and_boilerplate_without_missing_or_duplicate_links(spark):
    random = Random(1)
    base_words = generate_text(1, 120).split()

    def generate_variant():
        edit_positions = random.sample(range(len(base_words)), random.randint(1, 2))
        return " ".join(
            str(random.random()) if i in edit_positions else w
            for i, w in enumerate(base_words)
        )

    corpus = [" ".join(base_words)] * 100 + [generate_variant() for _ in range(100)]
    corpus += [
        f"{generate_text(2, 25)} {generate_text(seed, 50)}" for seed in range(100, 200)
    ]
    random.shuffle(corpus)
    texts = dict(enumerate(corpus))
    settings = JoinSettings(5, 0.8, 0.9999, 20, 32)
    result_df = near_duplicate_classes(
        create_documents_df(spark, texts.items()), settings
    )
    assert collect_sorted_rows(result_df) == compute_expected_clusters(texts)


def test_near_duplicate_group_is_not_compared_in_every_repetition(spark, monkeypatch):
    membership_counts = track_bucket_membership_counts(monkeypatch, jaccard_join)
    base_text = generate_text(1, 200)
    docs = create_documents_df(
        spark, [(seed, f"{base_text} {generate_text(seed, 8)}") for seed in range(600)]
    )
    actual = collect_sorted_rows(near_duplicate_classes(docs))
    assert actual == [(doc_id, 0, 599, doc_id == 0) for doc_id in range(600)]
    assert membership_counts[0] / 600 <= 3 < required_repetitions(JoinSettings(), 6)


def test_only_deeply_split_sets_get_extra_repetitions(spark, monkeypatch):
    root_path_counts = {}
    original_fn = jaccard_join._united_buckets

    def record_path_counts(nodes_df, settings):
        root_path_counts.update(
            collect_sorted_rows(nodes_df.filter("depth = 1").groupBy("id").count())
        )
        return original_fn(nodes_df, settings)

    monkeypatch.setattr(jaccard_join, "_united_buckets", record_path_counts)
    monkeypatch.setattr(jaccard_join, "_USUAL_DEPTH", 1)
    unique_texts = {seed: generate_text(seed, 50) for seed in range(100, 150)}
    texts = unique_texts | {
        i: f"{generate_text(1000, 25)} {generate_text(i // 2, 50)} {i}"
        for i in range(80)
    }
    settings = JoinSettings(recall=0.9999, small_bucket=25)
    result_df = near_duplicate_classes(
        create_documents_df(spark, texts.items()), settings
    )
    assert collect_sorted_rows(result_df) == compute_expected_clusters(texts)
    (baseline_count,) = {root_path_counts[doc_id] for doc_id in unique_texts}
    assert baseline_count < max(root_path_counts.values())


def test_required_repetitions_increase_with_depth_and_recall():
    baseline = required_repetitions(JoinSettings(), 6)
    assert (
        required_repetitions(JoinSettings(), 1)
        < baseline
        < required_repetitions(JoinSettings(), 12)
    )
    assert baseline < required_repetitions(JoinSettings(recall=0.9999), 6)
    with pytest.raises(ValueError, match="recall"):
        JoinSettings(recall=1)


def test_index_finds_pairs_just_above_threshold_and_none_below(spark):
    random = np.random.default_rng(1)
    base_vectors = random.normal(size=(1500, 64))
    base_vectors /= np.linalg.norm(base_vectors, axis=1, keepdims=True)
    above = generate_vectors_at_cosine(random, base_vectors[:1000], 0.901)
    below = generate_vectors_at_cosine(random, base_vectors[1000:], 0.899)
    embeddings_df = create_vectors_df(
        spark, enumerate(np.concatenate([base_vectors, 7 * above, below]).tolist())
    )
    result_df = near_duplicate_vectors(embeddings_df)
    linked_rows = collect_sorted_rows(result_df.filter("n_links > 0"))
    assert all(row[1:3] == (1, row[0] % 1500) and row[2] < 1000 for row in linked_rows)
    assert len(linked_rows) >= 0.97 * 2000
    ((true_links, found_links, recall),) = collect_sorted_rows(
        measure_recall(embeddings_df, result_df)
    )
    assert (true_links, found_links) == (
        40,
        sum(row[0] % 50 == 0 for row in linked_rows),
    )
    assert recall >= 0.9


def test_edge_case_vectors_and_skewed_group_match_brute_force(spark):
    random = np.random.default_rng(2)
    cluster = (random.normal(size=16) + random.normal(size=(150, 16)) / 20).tolist()
    random_vectors = random.normal(size=(200, 16)).tolist()
    valid_vectors = dict(enumerate([*cluster, *cluster[:1] * 100, *random_vectors]))
    invalid_vectors = [
        None,
        [],
        [0.0] * 16,
        [None, *cluster[0][1:]],
        [math.nan] * 16,
        [math.inf] * 16,
    ]
    rows = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors * 2, 1000),
        (0, cluster[0]),
        (None, cluster[0]),
    ]
    rows += [(2000, [1e200, 1e200]), (2001, [1e-200, 1e-200]), (2002, [1.0, 1.0, 0.0])]

    unit_vectors = {
        vec_id: np.divide(vector, np.linalg.norm(vector))
        for vec_id, vector in valid_vectors.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(unit_vectors, 2)
        if unit_vectors[a] @ unit_vectors[b] >= 0.9
    ]
    ids = sorted({vec_id for vec_id, _ in rows} - {None})
    result_df = near_duplicate_vectors(
        create_vectors_df(spark, rows), IndexSettings(block_members=40)
    )
    assert collect_sorted_rows(result_df) == [
        (vec_id, degree, min_id, vec_id == min_id)
        for vec_id, (min_id, degree) in brute_force.find_connected_components(
            ids, [*edges, (2000, 2001)]
        ).items()
    ]


def test_splitting_long_posting_lists_by_second_pivot_preserves_links(
    spark, monkeypatch
):
    random = np.random.default_rng(3)
    membership_counts = track_bucket_membership_counts(monkeypatch, embedding_dedup)
    pairs = random.normal(size=(600, 1, 32)) + random.normal(size=(600, 2, 32)) / 4
    embeddings_df = create_vectors_df(spark, enumerate(pairs.reshape(-1, 32).tolist()))
    index_options = {"described_by": 4, "listed_under": 2, "min_shared": 2}
    unsplit_rows, split_rows = (
        collect_sorted_rows(
            near_duplicate_vectors(
                embeddings_df, IndexSettings(block_members=size, **index_options)
            )
        )
        for size in (512, 2)
    )
    assert membership_counts[0] != membership_counts[1]
    assert split_rows == unsplit_rows
    assert sum(row[1] for row in unsplit_rows) > 600


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(near_duplicate_classes(create_documents_df(spark, [])))
        == []
    )
    assert (
        collect_sorted_rows(near_duplicate_vectors(create_vectors_df(spark, []))) == []
    )
