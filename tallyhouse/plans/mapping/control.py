"""Build load plans for target tables from the control table."""

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from typing import NamedTuple

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.mapping.targets import (
    DECLARED_TABLES,
    STANDARD_RULES,
    TargetColumn,
    translate_rule_to_spark_sql,
    parse_target_column,
)
from tallyhouse.sources.tables import create_local_df


@dataclass(frozen=True)
class ColumnMapping:
    """A target column with its source column and rule. A target with no source loads as null."""

    target: TargetColumn
    source_column: str | None = None
    rule_sql: str = STANDARD_RULES[None]
    result_type: str = "string"

    def apply_sql(self, expr: str) -> str:
        """Return SQL applying the rule to `expr`, as a string: empty for null, null on error."""
        if self.rule_sql in STANDARD_RULES.values():
            return f"if({expr} IS NULL, '', string({self.rule_sql.replace('source_column', expr)}))"
        # `try_to_binary` returns null on an error anywhere in its argument. The lambda binds
        # `source_column`, which avoids rewriting user-supplied SQL.
        try_sql = f"try_to_binary(coalesce(string(({self.rule_sql}\n)), ''), 'utf-8')"
        return f"transform(array({expr}), source_column -> string({try_sql}))[0]"

    def convert_sql(self, result: str, source: str, source_type: str = "string") -> str:
        """Return SQL for the target value, or null if the rule result is empty or unconvertible."""
        target_type = self.target.type
        if target_type is None:
            return f"nullif({result}, '')"
        if self.rule_sql == STANDARD_RULES[None]:
            return target_type.convert_sql(source, source_type)
        if self.result_type == "string":
            return target_type.parse_sql(result)
        return f"try_cast(try_cast({result} AS {self.result_type}) AS {target_type.sql_type})"


class MappingProblem(NamedTuple):
    """An unmapped target column or an invalid active mapping."""

    target_column: str
    mapping_id: int | None
    problem: str


@dataclass(frozen=True)
class LoadPlan:
    """The column mappings for a target table, and any problems found in them.

    `run_no` is the control table version, and `changed_by` is the user who created that version.
    """

    table_name: str
    feeds: Sequence[ColumnMapping]
    problems: Sequence[MappingProblem]
    run_no: int = 1
    changed_by: str | None = None

    @property
    def source_columns(self) -> list[str]:
        """The sorted names of the columns required in a source file."""
        return sorted({mapping.source_column for mapping in self.feeds} - {None})

    def problem_table(self, spark: SparkSession) -> DataFrame:
        """Return the mapping problems as a DataFrame."""
        schema = "target_column string, mapping_id bigint, problem string"
        return create_local_df(spark, self.problems, schema).coalesce(1)


def declared_plan(
    control: DataFrame, table_name: str, targets: Sequence[TargetColumn] | None = None
) -> LoadPlan:
    """Build the load plan for a table whose schema and constraints are declared in code.

    Only standard rules are supported. The latest valid mapping is used for each target column.
    """
    targets = targets or DECLARED_TABLES.get(table_name)
    if not targets:
        raise LookupError(f"No columns are declared for the table {table_name!r}.")
    by_name = {target.name: target for target in targets}
    mappings = {name: ColumnMapping(target) for name, target in by_name.items()}
    problems = []
    for row in get_active_mappings(control, table_name):
        name, rule = row.target_column, row.transformation_rule
        if rule not in STANDARD_RULES:
            problems.append(
                MappingProblem(
                    name, row.mapping_id, f"The rule {rule!r} is not usable."
                )
            )
        elif name not in by_name:
            problems.append(
                MappingProblem(name, row.mapping_id, "The table has no such column.")
            )
        else:
            mappings[name] = ColumnMapping(
                by_name[name], row.source_column, STANDARD_RULES[rule]
            )
    unmapped = (
        name for name, mapping in mappings.items() if mapping.source_column is None
    )
    problems.extend(
        MappingProblem(name, None, "No mapping is in force.") for name in unmapped
    )
    return LoadPlan(table_name, list(mappings.values()), problems)


def open_plan(control: DataFrame, table_name: str, *later: DataFrame) -> LoadPlan:
    """Build a load plan for any table, with its schema and custom SQL rules from the control table.

    Mappings with an unknown type or a rule Spark cannot resolve are reported and skipped. The
    latest valid mapping is used for each target column (case-insensitive), and mappings from the
    `later` control tables take precedence.
    """
    mappings, problems = {}, []
    for row in chain(
        *(get_active_mappings(df, table_name) for df in (control, *later))
    ):
        name = row.target_column
        try:
            mappings[name.lower()] = _resolve_mapping(control.sparkSession, row)
        except (ValueError, PySparkException) as error:
            problems.append(
                MappingProblem(name, row.mapping_id, str(error).strip().splitlines()[0])
            )
    if not mappings:
        raise LookupError(
            f"The control table has no usable mapping for {table_name!r}."
        )
    return LoadPlan(table_name, list(mappings.values()), problems)


def build_open_plans(
    files: DataFrame, control: DataFrame, *later: DataFrame
) -> list[LoadPlan]:
    """Build an `open_plan` for each table that has source files and at least one valid mapping."""
    mapped_tables = (
        reduce(DataFrame.union, later, control).select("table_name").distinct()
    )
    table_names = mapped_tables.join(
        files.select("table_name").distinct(), "table_name"
    ).collect()
    plans = []
    for (name,) in sorted(table_names):
        with suppress(LookupError):
            plans.append(open_plan(control, name, *later))
    return plans


def get_active_mappings(control: DataFrame, table_name: str) -> list[Row]:
    """Return the table's active mappings, oldest first."""
    active = control.filter(F.col("is_active") & (F.col("table_name") == table_name))
    return sorted(active.collect(), key=lambda row: row.mapping_id)


def _resolve_mapping(spark: SparkSession, row: Row) -> ColumnMapping:
    """Resolve a control table row to a mapping without running a Spark job.

    Raises unless the rule is a single expression convertible to the target type.
    """
    if row.target_column.lower() in ("file_id", "line_no", "run_no", "changed_by"):
        raise ValueError("The load itself fills this column.")
    target = parse_target_column(row.target_column, row.target_data_type)
    rule_sql = translate_rule_to_spark_sql(row.transformation_rule)
    empty_df = spark.range(0).selectExpr("string(id) AS source_column")
    ((_, result_type),) = empty_df.selectExpr(rule_sql).dtypes
    mapping = ColumnMapping(
        target, row.source_column, rule_sql, result_type.replace("void", "string")
    )
    empty_df.filter(
        f"{mapping.convert_sql(mapping.apply_sql('source_column'), 'source_column')} IS NULL"
    )
    return mapping
