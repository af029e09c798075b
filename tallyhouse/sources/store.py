"""Parquet table store with atomic multi-table commits.

Plain Parquet cannot overwrite a table while reading it, or update a table and its log atomically.
Every write therefore goes to a new folder, and a commit finishes by adding a small manifest that
lists each table's folders. Readers use the latest manifest, so a job that stops before committing
makes no visible changes. Data files are immutable and contain no soft-deleted rows.

    <root>/<table>/store_commit=<id>/<partition>/...      Parquet, written by Spark
    <root>/manifests/<number>.json
"""

import json
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.sources.filesystem import FileSystem
from tallyhouse.sources.scratch import create_scratch_folder
from tallyhouse.sources.tables import create_empty_df

_FOLDER_COLUMN = "store_commit"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Partition column values: dates, or strings that need no escaping in a path.
Partition = Sequence[str | date | None]


@dataclass
class _TableEntry:
    """A table's manifest entry, with one folder per partition per write."""

    schema: dict
    partition_by: list[str]
    folders: list[str] = field(default_factory=list)

    def folders_of(self, partitions: Iterable[Partition]) -> list[str]:
        partition_paths = {
            "/".join(
                f"{column}={_NULL_PARTITION if value is None else value}"
                for column, value in zip(self.partition_by, partition, strict=True)
            )
            for partition in partitions
        }
        return [
            folder
            for folder in self.folders
            if folder.partition("/")[2] in partition_paths
        ]


@dataclass
class _Manifest:
    """Snapshot of the table metadata and each stream's last committed batch ID."""

    tables: dict[str, _TableEntry] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class StagedWrite:
    """Data that has been written for a table but is not visible until committed."""

    name: str
    schema: StructType
    partition_by: list[str]
    folders: list[str]


class TableStore:
    """Store for one job's tables under `root`, which defaults to a new scratch folder.

    Supports a single writer at a time. If two commits overlap, the second to finish fails.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or create_scratch_folder(spark, "store")).rstrip("/")
        self._files = FileSystem(spark, self.root)
        latest_file = self._files.last_name(f"{self.root}/manifests/[0-9]*.json")
        self._commits = int(latest_file.removesuffix(".json")) - 1 if latest_file else 0
        self._manifest = _Manifest()

    def tables(self) -> list[str]:
        """Return the names of the committed tables."""
        return list(self._newest_manifest().tables)

    def has(self, name: str) -> bool:
        """Return whether the table has been committed."""
        return name in self.tables()

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table's latest snapshot. If `schema` is given, a missing table reads as empty."""
        table = self._newest_manifest().tables.get(name)
        if table is not None:
            return self._scan(name, table, table.folders)
        if schema is None:
            raise LookupError(f"There is no table {name!r} in {self.root}.")
        return create_empty_df(self.spark, schema)

    def read_all_files(self, name: str) -> DataFrame:
        """Read all of a table's data files, including those the manifest does not reference."""
        table = self._newest_manifest().tables[name]
        return self._scan(name, table, self._folders_on_storage(name))

    def draft(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> StagedWrite:
        """Stage a DataFrame as Parquet files for a later commit."""
        write_dir = f"{_FOLDER_COLUMN}=c{uuid4().hex}"
        path = self._files.make_own_folder(f"{self.root}/{name}/{write_dir}")
        df.write.mode("append").partitionBy(list(partition_by)).parquet(path)
        partitions = self._files.folders_at(path, len(partition_by))
        folders = [f"{write_dir}/{partition}".rstrip("/") for partition in partitions]
        return StagedWrite(name, df.schema, list(partition_by), folders)

    @contextmanager
    def commit(self) -> Iterator["Commit"]:
        """Collect changes and commit them atomically if the block exits without an error."""
        original_json = json.dumps(asdict(self._newest_manifest()))
        manifest = _parse_manifest(original_json)
        version = self._commits + 1
        yield Commit(self, manifest, version)
        if (updated_json := json.dumps(asdict(manifest))) != original_json:
            staging_path = f"{self.root}/manifests/_{uuid4().hex}"
            self._files.write_text(staging_path, updated_json)
            self._files.rename(staging_path, self._manifest_path(version))

    def unused_folders(self, name: str) -> list[str]:
        """List superseded and uncommitted table folders, safe to delete while the store is idle."""
        referenced = set(self._newest_manifest().tables[name].folders)
        unused = (
            folder
            for folder in self._folders_on_storage(name)
            if folder not in referenced
        )
        return [f"{self.root}/{name}/{folder}" for folder in unused]

    def free(self, name: str) -> list[str]:
        """Delete unused folders written by this application; return the remaining unused ones."""
        return [
            path
            for path in self.unused_folders(name)
            if not self._files.remove_own(path)
        ]

    def _folders_on_storage(self, name: str) -> list[str]:
        depth = len(self._newest_manifest().tables[name].partition_by) + 1
        return self._files.folders_at(f"{self.root}/{name}", depth)

    def _scan(self, name: str, table: _TableEntry, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        location = f"{self.root}/{name}"
        if not folders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", location)
        return reader.parquet(*(f"{location}/{folder}" for folder in folders)).drop(
            _FOLDER_COLUMN
        )

    def _newest_manifest(self) -> _Manifest:
        version = self._commits
        while self._files.exists(self._manifest_path(version + 1)):
            version += 1
        if version > self._commits:
            self._manifest = _parse_manifest(
                self._files.read_text(self._manifest_path(version))
            )
            self._commits = version
        return self._manifest

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/manifests/{version:012d}.json"


class Commit:
    """Pending changes that are written but not yet visible. `number` is the 1-based version.

    Different tables may be modified from different threads.
    """

    def __init__(self, store: TableStore, manifest: _Manifest, version: int):
        self.store, self.number = store, version
        self._tables = manifest.tables
        self._batches = manifest.batches

    def claim_batch(self, stream_name: str, batch_id: int) -> bool:
        """Record a stream's batch ID in this commit; return False if it was already committed."""
        is_new = batch_id > self._batches.get(stream_name, -1)
        if is_new:
            self._batches[stream_name] = batch_id
        return is_new

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append rows to a table and return them, read back from storage.

        The first write sets the partition columns, which come last. Later writes may add or omit
        other columns, which read as null where missing, but may not change a column's type.
        """
        if name in self._tables:
            partition_by = self._tables[name].partition_by
        staged = self.store.draft(name, df, partition_by)
        self.add(staged)
        return self.store._scan(name, self._tables[name], staged.folders)

    def add(self, staged: StagedWrite) -> None:
        """Add a staged write to its table, following the same schema rules as `append`."""
        table = self._tables.setdefault(
            staged.name, _TableEntry(staged.schema.jsonValue(), staged.partition_by)
        )
        if staged.partition_by != table.partition_by:
            raise ValueError(
                f"The table {staged.name!r} is partitioned by {table.partition_by}."
            )
        table.schema = _merge_schemas(
            StructType.fromJson(table.schema), staged.schema
        ).jsonValue()
        table.folders += staged.folders

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table and return the new rows, read back from storage."""
        self.clear(name)
        return self.append(name, df, partition_by)

    def clear(self, name: str) -> None:
        """Truncate a table, keeping its schema."""
        if name in self._tables:
            self._tables[name].folders = []

    def take_partitions(self, name: str, partitions: Iterable[Partition]) -> DataFrame:
        """Drop partitions and return their rows so the caller can re-append those to keep."""
        table = self._tables[name]
        dropped_folders = table.folders_of(partitions)
        table.folders = sorted(set(table.folders) - set(dropped_folders))
        return self.store._scan(name, table, dropped_folders)


def _parse_manifest(manifest_json: str) -> _Manifest:
    data = json.loads(manifest_json)
    tables = {name: _TableEntry(**entry) for name, entry in data["tables"].items()}
    if not all(isinstance(table.folders, list) for table in tables.values()):
        raise ValueError(
            "This store was written by a release before 0.2; load it anew."
        )
    return _Manifest(tables, data["batches"])


def _merge_schemas(
    existing_schema: StructType, incoming_schema: StructType
) -> StructType:
    columns = {column.name: column for column in existing_schema}
    for column in incoming_schema:
        existing_type = columns.setdefault(column.name, column).dataType.simpleString()
        if column.dataType.simpleString() != existing_type:
            raise ValueError(
                f"The column {column.simpleString()} is stored as {existing_type}."
            )
    return StructType(list(columns.values()))
