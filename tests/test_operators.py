"""Tests comparing operators with brute-force results on small, multi-partition datasets."""

from collections import Counter
from itertools import product
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators import joins, merge
from tallyhouse.operators.duplicates import deduplicate_with_counts
from tallyhouse.operators.fuzzy import closest_names, generate_candidate_pairs
from tallyhouse.operators.graph import chain_roots, connected_groups
from tallyhouse.operators.joins import join_to_lookup
from tallyhouse.operators.naming import assign_free_names
from tallyhouse.operators.ranking import number_rows
from tallyhouse.session import session_setting
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import create_local_df
from tests.brute_force import resolve_name_collisions, edit_distance
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows


@pytest.fixture
def many_tasks(spark):
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        yield


@pytest.mark.usefixtures("many_tasks")
def test_number_rows_matches_window_function_when_group_spans_partitions(spark):
    df = spark.range(3000).selectExpr(
        "id",
        "if(id % 2 = 0, NULL, id % 7) AS team",
        "nullif(hash(id) % 20, 0) AS score",
    )
    order_by = [F.desc_nulls_last("score"), F.asc("id")]
    expected_df = df.withColumn(
        "n", F.row_number().over(Window.partitionBy("team").orderBy(*order_by))
    )
    assert collect_sorted_rows(
        number_rows(df, ["team"], order_by, "n")
    ) == collect_sorted_rows(expected_df)


def test_connected_groups_match_brute_force_components(spark):
    rng = Random(3)
    chain_edges = [(node, node + 1) for node in range(300)]
    star_edges = [(400, node) for node in range(400, 600)]
    random_edges = [
        (rng.randrange(600, 900), rng.randrange(600, 900)) for _ in range(150)
    ]
    edges = chain_edges + star_edges + random_edges + chain_edges[:5]
    components = {node: {node} for node in range(1000)}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))

    nodes_df = spark.range(1000).toDF("node")
    result_df = connected_groups(
        nodes_df, create_local_df(spark, edges, "a long, b long")
    )
    assert collect_sorted_rows(result_df) == [
        (node, min(members), len(members)) for node, members in components.items()
    ]


def test_deduplication_preserves_signed_zero_of_retained_row(spark):
    rows = [
        (1, 0.0),
        (2, -0.0),
        (3, float("nan")),
        (4, float("nan")),
        (5, None),
        (6, None),
    ]
    deduplicated_df = deduplicate_with_counts(
        create_local_df(spark, rows, "id long, quantity double")
    )
    assert (
        str(collect_sorted_rows(deduplicated_df))
        == "[(2, -0.0, 2), (4, nan, 2), (6, None, 2)]"
    )


def test_chain_roots_match_brute_force_traversal(spark):
    rng = Random(4)
    parents = {0: None, **{node: node - 1 for node in range(1, 130)}}
    parents |= {node: rng.choice([None, *range(200, 330)]) for node in range(200, 320)}
    parents |= {400: 400, 401: 400, 402: 403, 403: 404, 404: 402}

    def find_root(start):
        node = start
        for depth in range(len(parents) + 1):
            if parents.get(node) is None:
                return start, node, depth, node in parents
            node = parents[node]
        return start, None, None, None

    result_df = chain_roots(
        create_local_df(spark, parents.items(), "node long, parent long")
    )
    assert_same_rows(collect_sorted_rows(result_df), map(find_root, parents))


def test_closest_names_match_brute_force_edit_distance(spark):
    rng, alphabet = Random(5), "AB É\U0001f600"

    def apply_random_edits(name):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(name) + 1)
            name = (
                name[:pos]
                + rng.choice(["", *alphabet])
                + name[pos + rng.randrange(2) :]
            )
        return name

    candidates = {
        "".join(rng.choices(alphabet, k=length)) for length in [*range(1, 30)] * 2
    }
    names = {apply_random_edits(name) for name in sorted(candidates) * 8}
    best_matches = {
        name: min(
            (edit_distance(name, candidate), candidate) for candidate in candidates
        )
        for name in names
    }
    result_df = closest_names(
        create_local_df(spark, zip(names), "name string"),
        create_local_df(spark, zip(candidates), "candidate string"),
    )
    expected = [
        (name, candidate, distance)
        for name, (distance, candidate) in best_matches.items()
        if distance <= 2
    ]
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_long_common_suffix_yields_few_candidate_pairs_and_correct_matches(spark):
    rng = Random(6)
    suffix = " GLOBAL MARKETS AND CLEARING LLC"

    def generate_firm_names(column, count):
        prefixes = {"".join(rng.choices("ABCDEFGHIJKLMNOP", k=6)) for _ in range(count)}
        return materialize(
            create_local_df(
                spark, ([prefix + suffix] for prefix in prefixes), f"{column} string"
            )
        )

    names_df = generate_firm_names("name", 2000)
    candidates_df = generate_firm_names("candidate", 2000)
    assert generate_candidate_pairs(names_df, candidates_df).count() < 50 * 2000
    distance = F.levenshtein(
        *(F.left(column, F.lit(6)) for column in ("name", "candidate"))
    )
    matches_df = (
        names_df.crossJoin(candidates_df)
        .withColumn("distance", distance)
        .filter("distance <= 2")
    )
    best_matches_df = matches_df.groupBy("name").agg(
        F.min(F.struct("distance", "candidate")).alias("best")
    )
    expected = collect_sorted_rows(
        best_matches_df, "name", "best.candidate", "best.distance"
    )
    assert collect_sorted_rows(closest_names(names_df, candidates_df)) == expected


@pytest.mark.parametrize("slots_per_task", [3, 1000])
def test_assign_free_names_matches_sequential_collision_resolution(
    spark, slots_per_task
):
    rng = Random(slots_per_task)
    suffixes = ["", "", "", "_1", "_1", "_2", "_3", "_5", "_0", "_01"]
    parts = product(
        ["a", "a", "a", "", "."], suffixes, suffixes[:6], [".csv", ".csv", "", "."]
    )
    names = [name for name in map("".join, parts) if name]
    files = [
        (f"folder{folder}", f"{rng.random():.12f}", rng.choice(names))
        for folder in range(30)
        for _ in range(folder * 6)
    ]
    files_df = create_local_df(
        spark, files, "folder string, source string, file_name string"
    )
    assert_same_rows(
        collect_sorted_rows(assign_free_names(files_df, slots_per_task)),
        resolve_name_collisions(files),
    )


@pytest.mark.usefixtures("many_tasks")
def test_large_lookup_join_avoids_broadcast_and_partition_skew(spark, monkeypatch):
    skewed_df = spark.range(0, 6000, 1, 40).selectExpr(
        "id", "if(id % 2 = 0, 7, nullif(id, 1)) AS k"
    )
    lookup_df = spark.range(5, 5000).selectExpr("id AS k", "-id AS label")
    broadcast_join_df = join_to_lookup(skewed_df, lookup_df, "k")
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 10)
    shuffle_join_df = join_to_lookup(skewed_df, lookup_df, "k")

    assert "BroadcastHashJoin" in get_physical_plan(broadcast_join_df)
    assert "Broadcast" not in get_physical_plan(shuffle_join_df)
    assert collect_sorted_rows(shuffle_join_df) == collect_sorted_rows(
        broadcast_join_df
    )
    partition_counts = Counter(
        collect_sorted_rows(shuffle_join_df.select(F.spark_partition_id()))
    )
    assert max(partition_counts.values()) < partition_counts.total() / 4


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_merge_upserts_only_source_keys(spark, store, monkeypatch, broadcast_keys):
    monkeypatch.setattr(merge, "MAX_BROADCAST_KEYS", broadcast_keys)
    table, expected = merge.KeyedTable("t", ["k"]), {}
    for batch in [
        {1: "a", 3: "b", 9: "c", None: "d"},
        {2: "e", 4: "f"},
        {},
        {None: "g", 9: None},
    ]:
        source_df = create_local_df(spark, batch.items(), "k int, v string")
        expected_matches = [
            (key, value) for key, value in expected.items() if key in batch
        ]
        assert_same_rows(
            collect_sorted_rows(table.read_matching(store, source_df)), expected_matches
        )
        with store.commit() as commit:
            table.merge(commit, source_df)
        expected |= batch
        assert_same_rows(collect_sorted_rows(table.read(store)), expected.items())


def test_merging_min_and_max_keys_writes_only_two_rows(spark, store):
    table = merge.KeyedTable("t", ["id"])
    initial_df = spark.range(200_000).withColumn("value", F.lit("old"))
    for source_df in (
        initial_df,
        initial_df.filter("id IN (0, 199999)").withColumn("value", F.lit("new")),
    ):
        with store.commit() as commit:
            table.merge(commit, source_df)
    assert store.read_all_files("t").count() == 200_002
    table.compact(store)
    assert collect_sorted_rows(store.read("t").groupBy("value").count()) == [
        ("new", 2),
        ("old", 199_998),
    ]


def test_diff_tables_reports_changed_missing_and_unexpected_rows(spark):
    schema = "k int, a int, b int"
    source_df = create_local_df(spark, [(1, 1, None), (2, 1, None), (3, 1, 1)], schema)
    target_df = create_local_df(spark, [(1, 1, None), (2, 1, 0), (4, 1, 1)], schema)
    diff_df = merge.diff_tables(source_df, target_df, ["k"], ["a", "b"])
    assert collect_sorted_rows(diff_df, "k", "difference", "differing_columns") == [
        (2, "changed", ["b"]),
        (3, "missing", None),
        (4, "unexpected", None),
    ]
