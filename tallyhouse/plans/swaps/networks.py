"""Graph analyses of swap lineage and counterparty networks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import normalize_identifier
from tallyhouse.operators.graph import chain_roots, connected_groups
from tallyhouse.sources.scratch import materialize

LINEAGE_FIELDS = ("uti", "prioruti")
PARTY_FIELDS = ("cp1", "cp2")


def find_lineage_roots(mart: DataFrame) -> DataFrame:
    """Find each swap's root UTI by following its `prioruti` links.

    If a swap has multiple predecessors, the smallest identifier is followed.
    """
    parent_links = (
        mart.groupBy(normalize_identifier("uti").alias("node"))
        .agg(F.min(normalize_identifier("prioruti")).alias("parent"))
        .filter(F.isnotnull("node"))
    )
    return chain_roots(parent_links).select(
        F.col("node").alias("uti"),
        F.col("root").alias("root_uti"),
        F.col("depth").cast("int").alias("depth"),
        F.col("root_listed").alias("root_reported"),
        F.isnull("root").alias("circular"),
    )


def find_party_networks(mart: DataFrame) -> DataFrame:
    """Return each party's connected component and its number of direct counterparties."""
    party1, party2 = (normalize_identifier(name) for name in PARTY_FIELDS)
    # `least` and `greatest` skip nulls, so a swap with only one party becomes a self-loop.
    edges = materialize(
        mart.select(
            F.least(party1, party2).alias("a"), F.greatest(party1, party2).alias("b")
        )
        .distinct()
        .dropna()
    )
    nodes = (
        edges.withColumn("node", F.explode(F.array("a", "b")))
        .groupBy("node")
        .agg(F.count_if(F.col("a") != F.col("b")).alias("partners"))
    )
    return connected_groups(nodes, edges).select(
        F.col("node").alias("party"),
        F.col("group_id").alias("network_id"),
        F.col("group_size").alias("network_size"),
        "partners",
    )
