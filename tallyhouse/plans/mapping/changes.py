"""Persistent control table. Mappings are never deleted, and each change is logged with its user."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import null_to_zero
from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.operators.merge import diff_tables, upsert
from tallyhouse.plans.mapping.control import LoadPlan, declared_plan
from tallyhouse.sources.scratch import materialize_with_metrics, scratch_scope
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import create_local_df

CONTROL_TABLE = "column_mappings"
CHANGE_LOG = "mapping_changes"
REQUEST_LOG = "mapping_requests"

_REQUEST_LOG_SCHEMA = "run_no int, request_id string, changed_by string"
_EDITABLE_COLUMNS = ["source_column", "transformation_rule", "is_active"]


@dataclass(frozen=True)
class _Change:
    """A change to a target column's mappings. A `source_column` of None matches any source."""

    table_name: str
    source_column: str | None
    target_column: str

    def _matches(self) -> Column:
        matches_target = (F.col("table_name") == self.table_name) & (
            F.col("target_column") == self.target_column
        )
        if self.source_column is None:
            return matches_target
        return matches_target & (F.col("source_column") == self.source_column)

    def _set(
        self, control: DataFrame, column: str, value: str | bool | None
    ) -> DataFrame:
        return control.withColumn(
            column, F.when(self._matches(), value).otherwise(F.col(column))
        )


@dataclass(frozen=True)
class SetRule(_Change):
    """Set the transformation rule of all matching mappings."""

    rule: str | None

    def apply(self, control: DataFrame) -> DataFrame:
        """Return the control table with this change applied."""
        return self._set(control, "transformation_rule", self.rule)


@dataclass(frozen=True)
class SetActive(_Change):
    """Activate or deactivate all matching mappings."""

    is_active: bool

    def apply(self, control: DataFrame) -> DataFrame:
        """Return the control table with this change applied."""
        return self._set(control, "is_active", self.is_active)


@dataclass(frozen=True)
class SetSource(_Change):
    """Set the source column of all matching mappings."""

    new_source_column: str

    def apply(self, control: DataFrame) -> DataFrame:
        """Return the control table with this change applied."""
        return self._set(control, "source_column", self.new_source_column)


@dataclass(frozen=True)
class AddMapping(_Change):
    """Add an active mapping with the next ID, unless a matching mapping already exists."""

    source_data_type: str = "varchar"
    target_data_type: str = "varchar"
    transformation_rule: str | None = None

    def apply(self, control: DataFrame) -> DataFrame:
        """Return the control table with this change applied."""
        max_id, match_count = control.agg(
            null_to_zero(F.max("mapping_id")), F.count_if(self._matches())
        ).first()
        if match_count:
            return control
        values = {**vars(self), "mapping_id": max_id + 1, "is_active": True}
        new_mapping = control.sparkSession.range(1, numPartitions=1).select(
            *(
                F.lit(values.get(field.name)).cast(field.dataType)
                for field in control.schema
            )
        )
        return control.union(new_mapping)


Change = SetRule | SetActive | SetSource | AddMapping


@dataclass(frozen=True)
class ChangeRequest:
    """Mapping changes requested by a user. Setting `request_id` makes the request idempotent."""

    user: str
    changes: Sequence[Change]
    approved: bool = True
    request_id: str | None = None


def import_control_table(store: TableStore, control: DataFrame) -> None:
    """Seed the stored control table from `control` if it does not exist yet."""
    if not store.has(CONTROL_TABLE):
        with store.commit() as commit:
            commit.append(CONTROL_TABLE, control)


def read_current_control(store: TableStore, initial_control: DataFrame) -> DataFrame:
    """Return the stored control table, falling back to `initial_control` if there is none."""
    return store.read(CONTROL_TABLE) if store.has(CONTROL_TABLE) else initial_control


def read_stored_plan(
    store: TableStore,
    initial_control: DataFrame,
    table_name: str,
    planner: Callable[[DataFrame, str], LoadPlan] = declared_plan,
) -> LoadPlan:
    """Build a plan from `read_current_control`, with the last applied request's run and user."""
    plan = planner(read_current_control(store, initial_control), table_name)
    if not store.has(REQUEST_LOG):
        return plan
    latest_request = store.read(REQUEST_LOG).orderBy(F.desc("run_no")).first()
    return replace(
        plan, run_no=latest_request.run_no, changed_by=latest_request.changed_by
    )


def with_changes(control: DataFrame, changes: Sequence[Change]) -> DataFrame:
    """Return the control table with the changes applied in order, without persisting it."""
    return reduce(lambda df, change: change.apply(df), changes, control)


@scratch_scope()
def change_mappings(
    store: TableStore, request: ChangeRequest, at: datetime | None = None
) -> None:
    """Apply an approved request. Only rows with a net change are timestamped and logged."""
    applied_ids = [
        row.request_id for row in store.read(REQUEST_LOG, _REQUEST_LOG_SCHEMA).collect()
    ]
    if not request.approved or request.request_id in filter(None, applied_ids):
        return
    before = store.read(CONTROL_TABLE)
    after = with_changes(before, request.changes)
    now = timestamp_literal(at)
    is_insert = F.col("difference") == "missing"
    created_at = F.when(is_insert, now).otherwise(F.col("source.created_date"))
    new_row = (
        F.col("source")
        .withField("created_date", created_at)
        .withField("modified_date", now)
    )
    log, metrics = materialize_with_metrics(
        diff_tables(after, before, ["mapping_id"], _EDITABLE_COLUMNS).select(
            "mapping_id",
            now.alias("changed_at"),
            F.lit(request.user).alias("changed_by"),
            F.col("target").alias("old"),
            new_row.alias("new"),
        ),
        changes=F.count("*"),
    )
    if metrics["changes"] or request.request_id:
        entry = len(applied_ids) + 2, request.request_id, request.user
        with store.commit() as commit:
            commit.append(
                REQUEST_LOG, create_local_df(store.spark, [entry], _REQUEST_LOG_SCHEMA)
            )
            commit.append(CHANGE_LOG, log)
            commit.replace(
                CONTROL_TABLE, upsert(before, log.select("new.*"), ["mapping_id"])
            )
