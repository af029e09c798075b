"""Reports on scheduled job definitions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.display import format_timestamp, format_yes_no
from tallyhouse.functions.paths import base_name, parse_s3_uri, name_with_digest
from tallyhouse.functions.text import null_to_empty
from tallyhouse.operators.joins import join_to_lookup
from tallyhouse.plans.inventory.runs import get_latest_runs
from tallyhouse.sources.reports import write_csv_per_group
from tallyhouse.sources.scratch import materialize_with_metrics

TAG_PREFIX = "Tag_"
# Jobs that predate engine versioning run on this version.
DEFAULT_ENGINE_VERSION = "0.9"

# Maps the inventory's fixed columns to their CSV header names.
INVENTORY_HEADER = {
    "job_name": "Name",
    "role_arn": "Role",
    "command_name": "Command_Name",
    "script_location": "Command_ScriptLocation",
    "python_version": "Command_PythonVersion",
    "max_capacity": "MaxCapacity",
    "number_of_workers": "NumberOfWorkers",
    "worker_type": "WorkerType",
    "engine_version": "EngineVersion",
    "timeout_minutes": "Timeout",
    "auto_scaling": "AutoScalingEnabled",
    "last_run_status": "LastRunStatus",
    "last_run_started_on": "LastRunStartedOn",
    "last_run_completed_on": "LastRunCompletedOn",
    "last_run_error": "LastRunErrorMessage",
}
TAG_REPORT_HEADER = {"job_name": "JobName"}


def filter_jobs_by_role(
    jobs: DataFrame, roles: Sequence[str] | None = None
) -> DataFrame:
    """Return the jobs that run under one of `roles`, or under any non-null role by default."""
    return jobs.filter(
        F.isnotnull("role_arn") if roles is None else F.col("role_arn").isin(*roles)
    )


def with_tag_columns(jobs: DataFrame) -> DataFrame:
    """Pivot each job's tags onto the sorted tag keys used by jobs with the same role.

    The columns vary by role, so they are stored as two arrays, `tag_columns` and `tag_values`.
    `role_share` is the fraction of the input jobs that belong to the role.
    """
    is_first_job_row = F.isnull("pos") | (F.col("pos") == 0)
    column_names = F.transform("keys", lambda key: F.concat(F.lit(TAG_PREFIX), key))
    roles, metrics = materialize_with_metrics(
        jobs.select("role_arn", F.posexplode_outer(F.map_keys("tags")))
        .groupBy("role_arn")
        .agg(
            F.sort_array(F.collect_set("col")).alias("keys"),
            F.count_if(is_first_job_row).alias("role_jobs"),
        )
        .withColumn("tag_columns", column_names),
        jobs=F.sum("role_jobs"),
    )
    tags = F.col("tags")
    return (
        join_to_lookup(jobs, roles, "role_arn", prune_scan=False)
        .withColumn(
            "tag_values", F.transform("keys", lambda key: null_to_empty(tags[key]))
        )
        .withColumn("role_share", F.col("role_jobs") / metrics["jobs"])
        .drop("keys", "tags", "role_jobs")
    )


def build_job_inventory(jobs: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each job with its flattened settings, its latest run and its role's tag columns."""
    run_columns = [
        "run_id",
        "job_name",
        "run_state",
        "started_on",
        "completed_on",
        "error_message",
    ]
    return (
        with_tag_columns(jobs)
        .join(get_latest_runs(runs.select(*run_columns)), "job_name", "left")
        .select(
            "job_name",
            "role_arn",
            F.replace(base_name("role_arn"), F.lit(":"), F.lit("_")).alias("role_file"),
            null_to_empty("job_command.command_name").alias("command_name"),
            null_to_empty("job_command.script_location").alias("script_location"),
            null_to_empty("job_command.python_version").alias("python_version"),
            "max_capacity",
            "number_of_workers",
            null_to_empty("worker_type").alias("worker_type"),
            null_to_empty("engine_version").alias("engine_version"),
            "timeout_minutes",
            format_yes_no(F.col("execution_property.enable_auto_scaling")).alias(
                "auto_scaling"
            ),
            null_to_empty("run_state").alias("last_run_status"),
            null_to_empty(format_timestamp(F.col("started_on"))).alias(
                "last_run_started_on"
            ),
            null_to_empty(format_timestamp(F.col("completed_on"))).alias(
                "last_run_completed_on"
            ),
            null_to_empty("error_message").alias("last_run_error"),
            "tag_columns",
            "tag_values",
            "role_share",
        )
    )


def write_role_files(jobs: DataFrame, header: Mapping[str, str], folder: str) -> None:
    """Write jobs with tag columns as one folder of CSV part files per role, with the header.

    Folder names include a hash of the full ARN, so roles with the same base name don't collide.
    Each role's part count is proportional to its size, so large roles use more of the cluster.
    """
    num_parts = F.ceil(
        F.col("role_share") * jobs.sparkSession.sparkContext.defaultParallelism
    )
    file_stem = name_with_digest(base_name("role_arn"), F.col("role_arn"))
    fixed_values = F.array(*(F.col(column).cast("string") for column in header))
    records = jobs.select(
        F.concat(file_stem, F.lit(".csv")).alias("group"),
        F.pmod(F.xxhash64("job_name"), num_parts).alias("part"),
        F.concat(F.lit(list(header.values())), "tag_columns").alias("header"),
        F.concat(fixed_values, "tag_values").alias("cells"),
    )
    write_csv_per_group(records, folder)


def unpivot_tags(jobs: DataFrame) -> DataFrame:
    """Unpivot the tag arrays into one row per job and tag column."""
    cells = F.posexplode(F.arrays_zip("tag_columns", "tag_values"))
    return jobs.select("job_name", cells).select(
        "job_name",
        F.col("col.tag_columns").alias("column_name"),
        (F.col("pos") + 1).alias("column_position"),
        F.col("col.tag_values").alias("cell"),
    )


def filter_below_version(jobs: DataFrame, major: int) -> DataFrame:
    """Return the jobs with an engine version below `major`, skipping unparseable versions."""
    version = F.coalesce("engine_version", F.lit(DEFAULT_ENGINE_VERSION))
    job_major = F.regexp_extract(F.trim(version), r"\A([0-9]+)(?:[.][0-9]+)?\z", 1)
    return jobs.filter(job_major.try_cast("bigint") < major).select(
        "job_name", version.alias("engine_version")
    )


def find_script_locations(jobs: DataFrame, name_part: str) -> DataFrame:
    """Return the script locations of jobs whose name contains `name_part`."""
    location = F.col("job_command.script_location")
    bucket, key = parse_s3_uri(location)
    return jobs.filter(F.col("job_name").contains(name_part) & (location != "")).select(
        "job_name",
        location,
        bucket.alias("script_bucket"),
        key.alias("script_key"),
        base_name(key).alias("script_file"),
    )
