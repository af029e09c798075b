"""Pairwise comparison within overlapping buckets, and clustering of the linked records.

Pairs are never materialized as rows. Exact duplicates are first reduced to one canonical record.
Each bucket, whatever its size, is then split into blocks, and a task compares two blocks at a time
as a matrix called a *tile*. A pair that shares several buckets is evaluated only in the one with
the lowest id, so a tile only needs to emit each member's link count and one edge connecting it to
its component.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import run_offsets
from tallyhouse.llm.tasks import map_whole_groups
from tallyhouse.operators.graph import connected_components
from tallyhouse.sources.scratch import materialize

BLOCK_SIZE = 512
_MATRIX_CELLS = 1 << 22

# Takes a tile's rows and a boolean matrix of candidate pairs; returns the matrix of matching pairs.
PairPredicate = Callable[[pa.RecordBatch, np.ndarray], np.ndarray]


def deduplicate_by_digest(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate by `digest`, keeping the row with the minimum `id` as the canonical record.

    Returns a mapping from each `id` to its canonical id (`original`), and the canonical records
    with the number of `copies` each represents. A row with a null digest maps to itself and is
    excluded from the records to compare.
    """
    df = materialize(df.dropDuplicates(["id"]))
    first_values = (
        F.first(name).alias(name) for name in df.columns if name not in ("id", "digest")
    )
    comparable_df = df.filter(F.isnotnull("digest"))
    canonical_df = materialize(
        comparable_df.groupBy("digest").agg(
            F.min("id").alias("id"), F.count("*").alias("copies"), *first_values
        )
    )
    members = comparable_df.select("id", "digest").join(
        canonical_df.selectExpr("digest", "id AS original", "copies"), "digest"
    )
    null_digest_df = df.filter(F.isnull("digest")).selectExpr(
        "id", "id AS original", "1 AS copies"
    )
    return members.drop("digest").unionByName(null_digest_df), canonical_df.drop(
        "digest"
    )


def deal_into_tiles(memberships: DataFrame, canonical_df: DataFrame) -> DataFrame:
    """Assign the rows of `canonical_df` to tiles using `memberships(id, bucket, blocks)`.

    Adds `tile`, `side` (which of the tile's blocks holds the row) and `earlier` (the row's buckets
    with lower ids).
    """
    buckets = F.sort_array(F.collect_set(F.struct("bucket", "blocks")))
    block = F.pmod(F.xxhash64("id", "place.bucket"), "place.blocks")
    other_block = F.col("other_block")
    return (
        memberships.groupBy("id")
        .agg(buckets.alias("buckets"))
        .join(canonical_df, "id")
        .select("*", F.posexplode("buckets").alias("rank", "place"))
        .withColumn(
            "other_block", F.explode(F.sequence(F.lit(0), F.col("place.blocks") - 1))
        )
        .select(
            *canonical_df.columns,
            F.xxhash64(
                "place.bucket",
                F.least(block, other_block),
                F.greatest(block, other_block),
            ).alias("tile"),
            F.signum(block - other_block).cast("byte").alias("side"),
            F.slice("buckets.bucket", 1, F.col("rank")).alias("earlier"),
        )
    )


def filter_tile_candidates(tiles: DataFrame, predicate: PairPredicate) -> DataFrame:
    """Keep rows that satisfy `predicate` with at least one other row in their tile."""

    def filter_batch(batch):
        masks = [pairs.any(axis=1) for _, pairs in _evaluate_tiles(batch, predicate)]
        return batch.filter(np.concatenate(masks)).columns

    return map_whole_groups(tiles, "tile", filter_batch, tiles.schema)


def link_tiles(tiles: DataFrame, predicate: PairPredicate) -> DataFrame:
    """Return the `id`, link count (`links`) and component `root` of each linked row, per tile."""

    def link_batch(batch):
        results = []
        for tile, adjacency in _evaluate_tiles(batch, predicate):
            ids = tile["id"].to_numpy()
            link_counts = adjacency @ tile["copies"].to_numpy()
            results.append(
                np.stack([ids, link_counts, ids[_component_roots(adjacency, ids)]])[
                    :, link_counts > 0
                ]
            )
        return list(np.concatenate(results, axis=1))

    return map_whole_groups(tiles, "tile", link_batch, "id long, links long, root long")


def assign_clusters(members: DataFrame, links: DataFrame) -> DataFrame:
    """Return each member's `id`, `n_links` and `class_id` (the minimum id in its component)."""
    links = materialize(links)
    components = connected_components(links.selectExpr("id AS a", "root AS b"))
    cluster_ids = materialize(
        components.groupBy("component").agg(F.min("node").alias("class_id"))
    )
    assignments = (
        components.join(cluster_ids, "component")
        .selectExpr("node AS original", "class_id", "0 AS links")
        .unionByName(
            links.selectExpr("id AS original", "links"), allowMissingColumns=True
        )
        .groupBy("original")
        .agg(F.min("class_id").alias("class_id"), F.sum("links").alias("links"))
    )
    return members.join(materialize(assignments), "original", "left").selectExpr(
        "id",
        "nvl(links, 0) + copies - 1 AS n_links",
        "nvl(class_id, original) AS class_id",
    )


def intersection_sizes(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Count the distinct values shared by each pair of lists. The diagonal holds the set sizes."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    row_indices = np.repeat(np.arange(len(counts)), counts)[order]
    distinct_indices = run_offsets(values, row_indices)[:-1]
    values = values[distinct_indices]
    row_indices = row_indices[distinct_indices]
    sizes = np.bincount(row_indices, minlength=len(counts))
    freqs = np.diff(run_offsets(values))
    row_indices = row_indices[np.repeat(freqs > 1, freqs)]
    freqs = freqs[freqs > 1]
    col_indices = np.repeat(np.arange(len(freqs)), freqs)

    intersections = np.zeros((len(counts), len(counts)), np.int32)
    chunk_width = max(min(len(freqs), _MATRIX_CELLS // len(counts)), 1)
    for start, stop in pairwise(run_offsets(col_indices // chunk_width)):
        incidence = np.zeros((len(counts), chunk_width), np.float32)
        incidence[row_indices[start:stop], col_indices[start:stop] % chunk_width] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)
    np.fill_diagonal(intersections, sizes)
    return intersections


def list_intersection_sizes(lists: pa.ListArray) -> np.ndarray:
    """Compute `intersection_sizes` for an Arrow list column."""
    return intersection_sizes(
        lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
    )


def _evaluate_tiles(batch: pa.RecordBatch, predicate: PairPredicate):
    for start, stop in pairwise(run_offsets(batch["tile"].to_numpy())):
        tile = batch[start:stop]
        sides = tile["side"].to_numpy()
        pairs = np.outer(sides, sides) <= 0
        np.fill_diagonal(pairs, False)
        if len(tile["earlier"].flatten()):
            pairs &= list_intersection_sizes(tile["earlier"]) == 0
        yield tile, predicate(tile, pairs) if pairs.any() else pairs


def _component_roots(adjacency: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Map each row of a symmetric adjacency matrix to the minimum-id row in its component."""
    roots = np.arange(len(ids))
    unvisited = adjacency.any(axis=1)
    for root in np.flatnonzero(unvisited)[np.argsort(ids[unvisited])]:
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
