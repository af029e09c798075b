"""Plan bucket tag changes and catalog the tag keys in use, without calling any external service."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.tags import (
    as_tag_list,
    as_tag_map,
    drop_null_key_tags,
    with_tag,
)
from tallyhouse.functions.text import equals_ignoring_case, is_blank
from tallyhouse.operators.ranking import number_rows
from tallyhouse.plans.inventory.resources import filter_by_kind

# Tag key that indicates whether a bucket contains personal data.
PII_TAG_KEY = "pii"


def set_tag_on_all_buckets(resources: DataFrame, key: str, value: str) -> DataFrame:
    """Return each bucket's tags after dropping blank PII tags and setting `key` to `value`."""

    def is_not_blank_pii_tag(tag: Column) -> Column:
        return ~(
            equals_ignoring_case(tag["tag_key"], PII_TAG_KEY)
            & is_blank(tag["tag_value"])
        )

    tags = F.col("tags")
    change_type = (
        F.when((F.col("tag_key") != key) | tags[key].eqNullSafe(value), "kept")
        .when(F.map_contains_key(tags, key), "overwritten")
        .otherwise("added")
    )
    return (
        _bucket_tag_maps(
            resources, F.filter(drop_null_key_tags("tags"), is_not_blank_pii_tag)
        )
        .select(
            "*", F.explode(with_tag(tags, key, value)).alias("tag_key", "tag_value")
        )
        .select("resource_id", "tag_key", "tag_value", change_type.alias("tag_change"))
    )


def reset_pii_tags(resources: DataFrame) -> DataFrame:
    """Return the tags of buckets marked as having no PII, with the PII tag value cleared."""
    reset_tags = F.explode(with_tag("tags", PII_TAG_KEY, "")).alias(
        "tag_key", "tag_value"
    )
    return (
        _bucket_tag_maps(resources, drop_null_key_tags("tags"))
        .filter(equals_ignoring_case(F.col("tags")[PII_TAG_KEY], "no"))
        .select("resource_id", reset_tags)
    )


def build_tag_key_catalog(jobs: DataFrame, resources: DataFrame) -> DataFrame:
    """Report coverage and distinct values per kind and tag key, and flag case variants of a key."""
    items = (
        jobs.select(F.lit("job").alias("kind"), as_tag_list("tags").alias("tags"))
        .union(resources.select("kind", "tags"))
        .withColumn("tags", drop_null_key_tags("tags"))
    )
    is_first_on_item = (
        F.array_position("tags.tag_key", F.col("col.tag_key")) == F.col("pos") + 1
    )
    case_variant_count = F.count("*").over(
        Window.partitionBy("kind", F.lower("tag_key"))
    )
    key_stats = (
        items.select("*", F.posexplode("tags"))
        .groupBy("kind", "col.tag_key", "col.tag_value")
        .agg(F.count_if(is_first_on_item).alias("items"))
        .groupBy("kind", "tag_key")
        .agg(
            F.sum("items").alias("tagged_items"),
            F.count("tag_value").alias("distinct_values"),
        )
        .withColumn("has_case_twin", case_variant_count > 1)
    )
    return (
        number_rows(key_stats, ["kind"], [F.col("tag_key")], "key_position")
        .join(items.groupBy("kind").count(), "kind")
        .select(
            "kind",
            "tag_key",
            F.col("key_position").cast("int").alias("key_position"),
            "tagged_items",
            (F.col("tagged_items") / F.col("count")).alias("coverage"),
            "distinct_values",
            "has_case_twin",
        )
    )


def _bucket_tag_maps(resources: DataFrame, tag_list: Column) -> DataFrame:
    buckets = filter_by_kind(resources, "bucket").select(
        "resource_id", tag_list.alias("tags")
    )
    return buckets.withColumn("tags", as_tag_map(F.col("tags")))
