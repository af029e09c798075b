"""Merging rows into tables by key, and comparing tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql_text import between, identifier, literals
from tallyhouse.functions.text import names_where
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.sources.scratch import materialize_measuring
from tallyhouse.sources.store import Commit, Store

# Hashes of this many keys take about 150 MB as a broadcast table.
MAX_BROADCAST_KEYS = 2_000_000

VERSION = "store_version"


@dataclass(frozen=True)
class KeyedTable:
    """A stored table with one row for each key, into which a merge writes only its own rows.

    They are appended as new versions. A reader gets the version that is greatest in `order`, and
    of equal ones that of the later commit. `compact` sheds the versions that no reader gets.
    """

    name: str
    keys: Sequence[str]
    order: Sequence[str] = ()

    def merge(self, commit: Commit, rows: DataFrame) -> DataFrame:
        """Insert the rows or let them replace those of their keys; returns them as read back."""
        versions = rows.withColumn(VERSION, F.lit(commit.number).cast("bigint"))
        # Sorted files let `read_matching` skip what a batch does not reach.
        return commit.append(
            self.name, versions.sortWithinPartitions(self.keys[0])
        ).drop(VERSION)

    def read(self, store: Store) -> DataFrame:
        """The current row of every key."""
        return self._current(store.read(self.name))

    def read_matching(self, store: Store, batch: DataFrame) -> DataFrame:
        """The current rows that may share a key with a stored batch; only these are shuffled."""
        if not store.has(self.name):
            return batch.limit(0)
        count, reached = _count_and_reach(batch, self.keys[0])
        hashes = batch.select(F.xxhash64(*self.keys).alias("_key_hash"))
        if count <= MAX_BROADCAST_KEYS:
            hashes = F.broadcast(hashes)
        same_hash = F.xxhash64(*self.keys) == F.col("_key_hash")
        return self._current(
            store.read(self.name).filter(reached).join(hashes, same_hash, "semi")
        )

    def compact(self, store: Store) -> None:
        """Rewrite the table with only its current rows. Readers see no change."""
        with store.commit() as commit:
            commit.clear(self.name)
            self.merge(commit, self.read(store).repartitionByRange(*self.keys))

    def _current(self, versions: DataFrame) -> DataFrame:
        row = F.struct(*map(identifier, versions.drop(VERSION).columns))
        newest = F.max_by(row, F.struct(*self.order, VERSION)).alias("_row")
        return versions.groupBy(*self.keys).agg(newest).select("_row.*")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The target with the source's rows inserted, or put in place of those with the same key."""
    return join_null_safe(target, source.select(*keys), keys, "left_anti").unionByName(
        source
    )


def only_new(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The source rows whose key the target does not have yet."""
    return join_null_safe(source, target.select(*keys), keys, "left_anti")


def not_yet_in(
    store: Store, table: str, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """The rows whose key a stored table lacks, which is what makes a load safe to repeat."""
    return only_new(rows, store.read(table), keys) if store.has(table) else rows


def new_files(store: Store, register: str, files: DataFrame) -> DataFrame | None:
    """The files that a load's register lacks; `None` if the load has run and has nothing to do."""
    unregistered, found = materialize_measuring(
        not_yet_in(store, register, files, ["file_id"]), files=F.count("*")
    )
    return unregistered if found["files"] or not store.has(register) else None


def compare(
    source: DataFrame, target: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """One row per key on which two tables with unique, non-null keys disagree.

    `difference` is `missing` (not in the target), `unexpected` (not in the source) or `changed`;
    for the last, `differing_columns` names those of `columns` that differ, null equalling null.
    `source` and `target` hold the two rows.
    """

    def packed(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*keys, F.struct(*rows.columns).alias(name))

    ours, theirs = F.col("source"), F.col("target")
    differing = names_where(
        {name: ~ours[name].eqNullSafe(theirs[name]) for name in columns}
    )
    difference = (
        F.when(theirs.isNull(), "missing")
        .when(ours.isNull(), "unexpected")
        .when(F.size(differing) > 0, "changed")
    )
    return (
        packed(source, "source")
        .join(packed(target, "target"), list(keys), "full")
        .withColumn("difference", difference)
        .filter(F.col("difference").isNotNull())
        .withColumn(
            "differing_columns", F.when(F.col("difference") == "changed", differing)
        )
    )


def _count_and_reach(source: DataFrame, key: str) -> tuple[int, str]:
    """The number of rows, and a SQL condition that holds for each of their values of the key."""
    name = identifier(key)
    all_days = (
        f"collect_set({name})" if dict(source.dtypes)[key] == "date" else "array()"
    )
    count, filled, low, high, days = source.selectExpr(
        "count(*)", f"count({name})", f"min({name})", f"max({name})", all_days
    ).first()
    conditions = [f"{name} IS NULL"] if filled < count else []
    if days:
        conditions.append(f"({name} IS NOT NULL AND {name} IN ({literals(days)}))")
    elif filled:
        conditions.append(between(key, low, high))
    return count, " OR ".join(conditions) or "false"
