"""Load source files into a target table according to a `LoadPlan`.

The store holds the target table `<name>` along with `<name>_rejects`, `<name>_files` and
`<name>_mapping_problems`. Invalid records are quarantined without failing the rest of the file.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql_text import identifier, literal
from tallyhouse.functions.text import matching_condition_names
from tallyhouse.operators.joins import join_to_lookup
from tallyhouse.operators.merge import find_new_files, upsert
from tallyhouse.operators.reshape import with_computed_once
from tallyhouse.plans.mapping.control import LoadPlan
from tallyhouse.plans.mapping.records import Source, has_columns_sql, check_file_columns
from tallyhouse.plans.mapping.targets import TargetColumn
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.store import TableStore


def rejects_table_name(table_name: str) -> str:
    """Return the name of the rejects table: one row per failed check, with the raw line."""
    return f"{table_name}_rejects"


def files_table(table_name: str) -> str:
    """Return the name of the table that tracks each file's load outcome and record counts."""
    return f"{table_name}_files"


def problems_table_name(table_name: str) -> str:
    """Return the name of the table that lists the mapping problems from the latest load."""
    return f"{table_name}_mapping_problems"


def read_target(store: TableStore, table_name: str) -> DataFrame:
    """Read the target table without the `run_no` and `changed_by` audit columns."""
    return store.read(table_name).drop("run_no", "changed_by")


@scratch_scope()
def load_mapped(store: TableStore, plan: LoadPlan, source: Source) -> None:
    """Load new files in a single commit. A file missing a required column is refused entirely."""
    name = plan.table_name
    with store.commit() as commit:
        new_files = find_new_files(store, files_table(name), source.files)
        if new_files is None:
            return
        outcomes, mapped = validate_files(source, new_files, plan)
        run_concurrently(
            store.spark,
            lambda: commit.append(name, _select_accepted(mapped, plan)),
            lambda: commit.append(rejects_table_name(name), _select_rejected(mapped)),
            lambda: commit.append(files_table(name), outcomes),
            lambda: commit.replace(
                problems_table_name(name), plan.problem_table(store.spark)
            ),
        )


def load_tables(
    store: TableStore, plans: Sequence[LoadPlan], source: Source
) -> DataFrame:
    """Load each file with its table's plan and return its outcome (`unmapped` if no plan)."""
    is_mapped = F.col("table_name").isin([plan.table_name for plan in plans])
    outcomes = source.files.filter(~is_mapped).selectExpr(
        "file_id",
        "table_name",
        "'unmapped' outcome",
        "0L loaded_records",
        "0L rejected_records",
    )
    for plan in plans:
        name = F.lit(plan.table_name)
        table_files = source.files.filter(F.col("table_name") == name)
        load_mapped(store, plan, replace(source, files=table_files))
        table_outcomes = store.read(files_table(plan.table_name)).withColumn(
            "table_name", name
        )
        outcomes = outcomes.union(table_outcomes.select(*outcomes.columns))
    return outcomes


@scratch_scope()
def reload_failures(store: TableStore, plan: LoadPlan, source: Source) -> None:
    """Retry refused files and rejected records that this plan has not processed yet.

    Records that now load are removed from the rejects table; the rest remain. Previously loaded
    rows are never modified.
    """
    name = plan.table_name
    required_columns = plan.source_columns
    with store.commit() as commit:
        files = store.read(files_table(name))
        rejects = store.read(rejects_table_name(name))
        retry_files = files.filter(
            f"run_no < {plan.run_no} AND {has_columns_sql(required_columns)}"
        ).filter("outcome = 'refused' OR rejected_records > 0")
        if retry_files.isEmpty():
            return
        rejected_lines = rejects.select("file_id", "line_no", "line_text").distinct()
        records = source.records(
            retry_files.filter("outcome = 'refused'"), required_columns
        ).unionByName(
            source.records(retry_files, required_columns, only=rejected_lines)
        )
        mapped = materialize(map_records(records, plan))
        skipped_rejects = rejects.join(retry_files, "file_id", "left_anti")
        outcomes = _compute_file_outcomes(retry_files, mapped, plan)
        commit.append(name, _select_accepted(mapped, plan))
        commit.replace(
            rejects_table_name(name),
            skipped_rejects.unionByName(_select_rejected(mapped)),
        )
        commit.replace(files_table(name), upsert(files, outcomes, ["file_id"]))
        commit.replace(problems_table_name(name), plan.problem_table(store.spark))


def validate_files(
    source: Source, files: DataFrame, plan: LoadPlan
) -> tuple[DataFrame, DataFrame]:
    """Return the per-file outcomes and mapped records for `files`, without loading them."""
    file_metadata = materialize(source.describe(files)).withColumn(
        "loaded_records", F.lit(0)
    )
    valid_files = file_metadata.filter(has_columns_sql(plan.source_columns))
    mapped = materialize(
        map_records(source.records(valid_files, plan.source_columns), plan)
    )
    return _compute_file_outcomes(file_metadata, mapped, plan), mapped


def compare_plans(source: Source, before: LoadPlan, after: LoadPlan) -> DataFrame:
    """Return the lines whose outcome or values differ between two plans for the same targets."""
    plans = {"before": before, "after": after}
    required_columns = sorted({*before.source_columns, *after.source_columns})
    schema_checks = {
        f"fits_{label}": F.expr(has_columns_sql(plans[label].source_columns))
        for label in plans
    }
    files = materialize(
        source.describe(source.files)
        .withColumns(schema_checks)
        .filter(" OR ".join(schema_checks))
    )
    lines = join_to_lookup(
        source.records(files, required_columns),
        files.select("file_id", *schema_checks),
        "file_id",
        prune_scan=False,
    )
    for label, plan in plans.items():
        outcome = (
            f"if(fits_{label}, if(size(failures) = 0, 'loaded', 'rejected'), 'refused')"
        )
        result = F.expr(f"struct({outcome} AS outcome, record)")
        lines = with_computed_once(
            _with_validation_results(lines, plan, required_columns), label, result
        )
    old = F.col("before.record")
    new = F.col("after.record")
    targets = sorted(mapping.target.name for mapping in before.feeds)
    changed = matching_condition_names(
        {name: ~old[name].eqNullSafe(new[name]) for name in targets}
    )
    loaded_by_both = F.expr("before.outcome = 'loaded' AND after.outcome = 'loaded'")
    return lines.select(
        "file_id",
        "line_no",
        *(F.col(f"{label}.outcome").alias(f"outcome_{label}") for label in plans),
        F.when(loaded_by_both, F.array_join(changed, ",")).alias("changed_columns"),
    ).filter("outcome_before <> outcome_after OR changed_columns <> ''")


def map_records(records: DataFrame, plan: LoadPlan) -> DataFrame:
    """Apply transformation rules, type conversions and validation checks in a single pass.

    Valid lines have a `record` struct of target values and null `failures`. Invalid lines keep
    their `line_text` and list their `failures`: target column, check name and raw value.
    """
    return _with_validation_results(records, plan, plan.source_columns).selectExpr(
        "file_id",
        "line_no",
        "if(size(failures) = 0, record, NULL) AS record",
        "if(size(failures) > 0, failures, NULL) AS failures",
        "if(size(failures) > 0, line_text, NULL) AS line_text",
    )


def _with_validation_results(
    records: DataFrame, plan: LoadPlan, required_columns: Sequence[str]
) -> DataFrame:
    """Add a `record` struct of target values and a `failures` array of failed checks."""
    types = [
        field.dataType.simpleString() for field in records.schema["sources"].dataType
    ]
    sources = {
        name: (f"sources.at_{i}", types[i]) for i, name in enumerate(required_columns)
    }
    passthrough_columns = records.drop("record", "failures").columns
    raw_exprs = {}
    result_exprs = {}
    value_exprs = {}
    failure_exprs = []
    for i, mapping in enumerate(plan.feeds):
        raw, result, value, target = (
            f"raw_{i}",
            f"result_{i}",
            f"value_{i}",
            mapping.target,
        )
        source, source_type = sources.get(
            mapping.source_column, ("string(NULL)", "string")
        )
        raw_exprs[raw] = f"nullif(string({source}), '')"
        result_exprs[result] = mapping.apply_sql(raw)
        value_exprs[value] = mapping.convert_sql(result, source, source_type)
        failure_exprs.append(
            _failure(
                literal(target.name),
                _first_failed_check_sql(target, result, value),
                raw,
            )
        )
    for exprs in (raw_exprs, result_exprs, value_exprs):
        records = records.selectExpr(
            "*", *(f"{sql} AS {name}" for name, sql in exprs.items())
        )

    malformed_sql = _failure("NULL", "'malformed_line'", "NULL")
    failures_sql = f"filter(array({', '.join(failure_exprs)}), failure -> failure.check_name IS NOT NULL)"
    record_fields = (
        f"{value} AS {identifier(mapping.target.name)}"
        for value, mapping in zip(value_exprs, plan.feeds, strict=True)
    )
    return records.selectExpr(
        *passthrough_columns,
        f"struct({', '.join(record_fields)}) AS record",
        f"if(sources IS NULL, array({malformed_sql}), {failures_sql}) AS failures",
    )


def _select_accepted(mapped: DataFrame, plan: LoadPlan) -> DataFrame:
    return mapped.filter("failures IS NULL").select(
        "file_id",
        "line_no",
        F.lit(plan.run_no).alias("run_no"),
        F.lit(plan.changed_by).cast("string").alias("changed_by"),
        "record.*",
    )


def _select_rejected(mapped: DataFrame) -> DataFrame:
    return mapped.select("file_id", "line_no", F.inline("failures"), "line_text")


def _compute_file_outcomes(
    files: DataFrame, mapped: DataFrame, plan: LoadPlan
) -> DataFrame:
    """Compute each file's load outcome and record counts.

    `files` must include `columns` and the `loaded_records` count from earlier attempts.
    """
    counts = mapped.groupBy("file_id").agg(
        F.count("*").alias("records"), F.count("failures").alias("rejected")
    )
    checked_files = check_file_columns(
        files.drop("missing_columns"), plan.source_columns
    )
    return checked_files.join(counts, "file_id", "left").selectExpr(
        "file_id",
        "object_key",
        "if(can_load, 'loaded', 'refused') AS outcome",
        "loaded_records + coalesce(records - rejected, 0) AS loaded_records",
        "coalesce(rejected, 0) AS rejected_records",
        "missing_columns",
        "file_format",
        "columns",
        f"{plan.run_no} AS run_no",
    )


def _first_failed_check_sql(target: TargetColumn, result: str, value: str) -> str:
    """Return SQL for the name of the first check the target value fails, or null if all pass."""
    checks = [(f"{result} IS NULL OR {result} <> '' AND {value} IS NULL", "type")]
    if target.required:
        checks.append((f"{value} IS NULL", "not_null"))
    if target.bounds:
        low, high = target.bounds
        checks.append((f"{value} < {low} OR {value} > {high}", "range"))
    if target.max_length:
        checks.append((f"length({value}) > {target.max_length}", "length"))
    return f"CASE {' '.join(f'WHEN {condition} THEN {literal(name)}' for condition, name in checks)} END"


def _failure(target: str, check: str, raw: str) -> str:
    return f"named_struct('target_column', {target}, 'check_name', {check}, 'raw_value', {raw})"
