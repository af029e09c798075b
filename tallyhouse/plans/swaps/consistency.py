"""Detect duplicate swaps and conflicting product descriptions in the mart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.plans.filings.layout import SWAP_FORMAT

# The oldest layout with product fields. Fields added later are excluded because they would
# conflict whenever filers use different layouts.
_FIRST_LAYOUT_WITH_PRODUCTS = 275

DESCRIPTION_FIELDS = tuple(
    field.name
    for field in SWAP_FORMAT.product_fields
    if field.name != "upi" and field.position <= _FIRST_LAYOUT_WITH_PRODUCTS
)


def find_key_collisions(mart: DataFrame) -> DataFrame:
    """Return record keys duplicated within a file date, along with their filers."""
    return (
        mart.groupBy("file_date", "record_key")
        .agg(
            F.count("*").alias("mart_rows"),
            F.collect_set(F.struct("filer", "asset_class")).alias("sources"),
        )
        .filter(F.col("mart_rows") > 1)
        .withColumns(
            {
                "slices": F.size("sources").cast("bigint"),
                "filers": F.sort_array(F.array_distinct("sources.filer")),
            }
        )
        .drop("sources")
    )


def find_product_conflicts(mart: DataFrame) -> DataFrame:
    """Return product identifiers with conflicting descriptions, and the fields that differ."""
    conflict_exprs = (
        f"if(min({name}) <> max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"
        for name in DESCRIPTION_FIELDS
    )
    return (
        mart.filter(f"layout >= {_FIRST_LAYOUT_WITH_PRODUCTS} AND upi IS NOT NULL")
        .groupBy("upi", *DESCRIPTION_FIELDS)
        .agg(F.count("*").alias("rows"))
        .groupBy("upi")
        .agg(
            F.count("*").alias("descriptions"),
            F.sum("rows").alias("mart_rows"),
            F.expr(f"array_compact(array({', '.join(conflict_exprs)}))").alias(
                "differing_fields"
            ),
        )
        .filter(F.col("descriptions") > 1)
    )
