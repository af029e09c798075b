"""Tags stored as a map or as an array of `struct<tag_key, tag_value>` that allows duplicate keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def drop_null_key_tags(tags: Column | str) -> Column:
    """Drop null elements and tags with a null key. A null array becomes an empty array."""
    return F.filter(F.coalesce(tags, F.array()), lambda tag: tag["tag_key"].isNotNull())


def get_first_tag_value(tags: Column | str, key: str) -> Column:
    """Return the value of the first tag whose key matches exactly, or null if there is none."""
    return F.get(F.filter(tags, lambda tag: tag["tag_key"] == key), 0)["tag_value"]


def as_tag_map(tags: Column) -> Column:
    """Convert the output of `drop_null_key_tags` to a map, keeping the last value for each key."""

    def is_last_occurrence(tag: Column, index: Column) -> Column:
        later_keys = F.slice(tags["tag_key"], index + 2, F.size(tags))
        return ~F.array_contains(later_keys, tag["tag_key"])

    return F.map_from_entries(F.filter(tags, is_last_occurrence))


def as_tag_list(tags: Column | str) -> Column:
    """Convert a tag map to an array of structs."""
    return F.map_entries(tags).cast("array<struct<tag_key string, tag_value string>>")


def with_tag(tags: Column | str, key: str, value: str) -> Column:
    """Return the tag map with `key` added or overwritten."""
    other_tags = F.map_filter(tags, lambda tag_key, _: tag_key != key)
    return F.map_concat(other_tags, F.create_map(F.lit(key), F.lit(value)))
