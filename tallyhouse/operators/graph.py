"""Graph algorithms on DataFrames that converge in a logarithmic number of iterations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import (
    materialize,
    materialize_with_metrics,
    stored_result,
)


def connected_groups(
    nodes: DataFrame, links: DataFrame, *aggregations: Column
) -> DataFrame:
    """Annotate each unique `node` with its connected component in the edge list `links(a, b)`.

    Adds `group_id` (the component's smallest node), `group_size` (its node count) and any extra
    `aggregations` over its nodes. An isolated node forms its own group.
    """
    members = materialize(
        _relabel(
            nodes.withColumn("component", F.col("node")),
            "component",
            connected_components(links),
        )
    )
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size"), *aggregations
    )
    # Materialize first: AQE only splits a skewed join if neither side is a direct aggregate output.
    return members.join(materialize(groups), "component").drop("component")


@stored_result
def connected_components(links: DataFrame) -> DataFrame:
    """Return one row per `node` in the edge list `links(a, b)`, with its `component` label.

    The label is an arbitrary node of the component. Nodes that only have self-loops are excluded.

    Each iteration contracts every node into the lowest-hash node within two hops and drops the
    resulting self-loops. A star converges in one iteration, and even a long chain shrinks by a
    constant factor. The edges of a high-degree node are only aggregated and joined, never collected.
    """
    mappings: list[DataFrame] = []
    edges, edge_count = _deduplicate_edges(links)
    while edge_count:
        mapping = _min_neighbor_labels(edges, _min_neighbor_labels(edges))
        mappings.append(mapping)
        edges, edge_count = _deduplicate_edges(
            _relabel(_relabel(edges, "a", mapping), "b", mapping)
        )
    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    while mappings:
        labels = _relabel(mappings.pop(), "component", labels)
    return labels


@stored_result
def chain_roots(nodes: DataFrame) -> DataFrame:
    """Find the root of every node in `nodes(node, parent)`. Nodes must be unique.

    Returns `node`, `root`, `depth` in hops and `root_listed`, which is false if the chain ends at
    a parent missing from `nodes`. The last three are null if the chain leads into a cycle.

    Uses pointer jumping: each iteration doubles the distance covered by every unresolved node. If
    an iteration resolves no nodes, only cycles remain.
    """
    initial_paths = nodes.select(
        "node",
        F.coalesce("parent", "node").alias("root"),
        F.col("parent").isNotNull().cast("bigint").alias("depth"),
        F.when(F.isnull("parent"), True).alias("root_listed"),
    )
    is_resolved = F.col("root_listed").isNotNull()
    metric_exprs = {"finished": F.count("root_listed"), "walks": F.count("*")}
    paths = materialize(initial_paths)
    resolved = paths.limit(0)
    while True:
        next_hops = paths.union(resolved).toDF(
            "root", "next_root", "next_depth", "next_listed"
        )
        resolved = resolved.union(paths.filter(is_resolved))
        is_parent_missing = F.isnull("next_root")
        paths, metrics = materialize_with_metrics(
            paths.filter(~is_resolved)
            .join(next_hops, "root", "left")
            .select(
                "node",
                F.coalesce("next_root", "root").alias("root"),
                (F.col("depth") + F.coalesce("next_depth", F.lit(0))).alias("depth"),
                F.when(is_parent_missing, False)
                .otherwise(F.col("next_listed"))
                .alias("root_listed"),
            ),
            **metric_exprs,
        )
        if metrics["finished"] in (0, metrics["walks"]):
            return resolved.union(paths).select(
                "node",
                F.when(is_resolved, F.col("root")).alias("root"),
                F.when(is_resolved, F.col("depth")).alias("depth"),
                "root_listed",
            )


def _deduplicate_edges(links: DataFrame) -> tuple[DataFrame, int]:
    canonical_edges = links.filter(F.col("a") != F.col("b")).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    unique_edges, metrics = materialize_with_metrics(
        canonical_edges.distinct(), links=F.count("*")
    )
    return unique_edges, metrics["links"]


def _min_neighbor_labels(
    links: DataFrame, labels: DataFrame | None = None
) -> DataFrame:
    """Assign each node the lowest-hash node (or label, if given) among itself and its neighbors."""
    endpoint_pairs = (
        F.struct(F.col(src).alias("node"), F.col(dst).alias("other"))
        for src in "ab"
        for dst in "ab"
    )
    neighbors = links.select(F.inline(F.array(*endpoint_pairs)))
    if labels is not None:
        neighbors = _relabel(neighbors, "other", labels)
    min_label = F.min(F.struct(F.xxhash64("other"), "other"))["other"]
    return materialize(neighbors.groupBy("node").agg(min_label.alias("component")))


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their labels, leaving unlabeled nodes unchanged."""
    label_lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    return (
        df.join(label_lookup, column, "left")
        .withColumn(column, F.coalesce("_label", column))
        .select(*df.columns)
    )
