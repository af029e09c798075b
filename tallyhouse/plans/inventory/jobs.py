"""Entry points for the inventory reports.

They read `etl_jobs`, `job_runs`, `cloud_resources` and `landing_files`. Reports and models are
never overwritten, so each run needs its own `output_dir`.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.inventory import (
    definitions,
    forecasts,
    resources,
    runs,
    storage,
    tagging,
)
from tallyhouse.plans.inventory.forecasts import OutcomePrior, RunModel
from tallyhouse.sources.reports import resolve_report_folder, write_csv
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import read_table

BUCKET_TAGS = "bucket_tags"
RESET_BUCKET_TAGS = "reset_bucket_tags"

FIRST_SCORED_DAY = date(2024, 10, 1)


def job_inventory_by_role(
    spark: SparkSession,
    data_dir: str,
    roles: Sequence[str] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write one CSV per role with job settings, latest runs and tags, and return the rows."""
    jobs = definitions.filter_jobs_by_role(_read_jobs(spark, data_dir), roles)
    inventory = materialize(
        definitions.build_job_inventory(jobs, _read_runs(spark, data_dir))
    )
    folder = f"{resolve_report_folder(spark, output_dir)}/job_inventory"
    definitions.write_role_files(inventory, definitions.INVENTORY_HEADER, folder)
    return inventory.drop("role_share")


def job_tag_report(
    spark: SparkSession,
    data_dir: str,
    role: str = "arn:example:iam::000000000000:role/ingest",
    output_dir: str | None = None,
) -> DataFrame:
    """Write a CSV of one role's jobs with a column per tag key, and return the unpivoted tags."""
    jobs = definitions.with_tag_columns(
        definitions.filter_jobs_by_role(_read_jobs(spark, data_dir), [role])
    )
    folder = f"{resolve_report_folder(spark, output_dir)}/job_tags"
    definitions.write_role_files(jobs, definitions.TAG_REPORT_HEADER, folder)
    return definitions.unpivot_tags(jobs)


def jobs_below_version(
    spark: SparkSession, data_dir: str, major: int = 3, output_dir: str | None = None
) -> DataFrame:
    """List the jobs that need an engine upgrade. No CSV is written if there are none."""
    outdated = definitions.filter_below_version(_read_jobs(spark, data_dir), major)
    folder = f"{resolve_report_folder(spark, output_dir)}/jobs_below_version_{major}"
    write_csv(outdated.toDF("Job Name", "Engine Version"), folder, even_if_empty=False)
    return outdated


def job_script_locations(
    spark: SparkSession, data_dir: str, name_part: str = "datalake"
) -> DataFrame:
    """Return the script bucket, key and file name for jobs whose name contains `name_part`."""
    return definitions.find_script_locations(_read_jobs(spark, data_dir), name_part)


def job_run_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize successes, failures and run durations by role and day."""
    return runs.summarize_daily_health(
        _read_runs(spark, data_dir), _read_jobs(spark, data_dir)
    )


def newest_failed_runs(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """List the `n` most recent failed runs for on-call triage."""
    return runs.get_latest_failures(
        _read_runs(spark, data_dir), _read_jobs(spark, data_dir), n
    )


def job_failure_risk(
    spark: SparkSession,
    data_dir: str,
    first_scored_day: date = FIRST_SCORED_DAY,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Score failure risk using a model trained on earlier runs or loaded from `model_dir`.

    Evaluation metrics and any newly trained model are written to `output_dir`.
    """
    folder = f"{resolve_report_folder(spark, output_dir)}/failure_risk"
    labeled_runs = forecasts.label_failures(_read_runs(spark, data_dir))
    splits = forecasts.split_by_date(labeled_runs, first_scored_day)
    predictions = _predict(
        *splits, _read_jobs(spark, data_dir), forecasts.FAILURE_PRIOR, model_dir, folder
    )
    risks = materialize(forecasts.to_failure_probabilities(predictions))
    write_csv(forecasts.evaluate_failure_risks(risks), f"{folder}/quality")
    return risks


def job_duration_forecast(
    spark: SparkSession,
    data_dir: str,
    first_scored_day: date = FIRST_SCORED_DAY,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict run durations using a model trained on earlier runs or loaded from `model_dir`.

    Evaluation metrics and any newly trained model are written to `output_dir`.
    """
    folder = f"{resolve_report_folder(spark, output_dir)}/duration_forecast"
    labeled_runs = forecasts.label_durations(_read_runs(spark, data_dir))
    splits = forecasts.split_by_date(labeled_runs, first_scored_day)
    predictions = _predict(
        *splits,
        _read_jobs(spark, data_dir),
        forecasts.LOG_SECONDS_PRIOR,
        model_dir,
        folder,
    )
    forecast = materialize(forecasts.to_duration_seconds(predictions))
    write_csv(forecasts.evaluate_duration_forecast(forecast), f"{folder}/quality")
    return forecast


def security_rule_search(
    spark: SparkSession, data_dir: str, cidr: str = "203.0.113.0/32"
) -> DataFrame:
    """Find the security group rules that allow ingress from a CIDR block."""
    return resources.find_rules_by_cidr(_read_resources(spark, data_dir), cidr)


def instance_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the instances in jobs' `host` tags, matching by ID and falling back to name."""
    terms = resources.extract_host_terms(_read_jobs(spark, data_dir))
    return resources.describe_instances(terms, _read_resources(spark, data_dir))


def cluster_inventory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the flattened warehouse clusters to CSV and return the rows."""
    clusters = resources.flatten_clusters(_read_resources(spark, data_dir))
    renamed = clusters.withColumnsRenamed(resources.CLUSTER_HEADER)
    write_csv(renamed, f"{resolve_report_folder(spark, output_dir)}/clusters")
    return clusters


def bucket_tag_update(
    spark: SparkSession,
    data_dir: str,
    key: str = "retention",
    value: str = "7y",
    store_dir: str | None = None,
) -> DataFrame:
    """Set a tag on every bucket, drop blank privacy tags and store the updated tag sets."""
    updated = tagging.set_tag_on_all_buckets(
        _read_resources(spark, data_dir), key, value
    )
    with TableStore(spark, store_dir).commit() as commit:
        return commit.replace(BUCKET_TAGS, updated)


def bucket_pii_reset(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Blank the PII tag on buckets marked as PII-free and store their updated tag sets."""
    updated = tagging.reset_pii_tags(_read_resources(spark, data_dir))
    with TableStore(spark, store_dir).commit() as commit:
        return commit.replace(RESET_BUCKET_TAGS, updated)


def tag_key_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tag keys in use, their coverage, and keys that differ only in case."""
    return tagging.build_tag_key_catalog(
        _read_jobs(spark, data_dir), _read_resources(spark, data_dir)
    )


def storage_file_listing(
    spark: SparkSession,
    data_dir: str,
    bucket: str = "secure-drop",
    folder: str = "inbound/",
    suffix: str = ".pgp",
) -> DataFrame:
    """List the pending encrypted files under a folder."""
    landing_files = read_table(spark, data_dir, "landing_files")
    return storage.list_pending_files(landing_files, bucket, folder, suffix)


def storage_flat_names(
    spark: SparkSession, data_dir: str, prefix: str = ""
) -> DataFrame:
    """Plan a copy of each bucket into a single folder without file name collisions."""
    return storage.plan_flat_copy(read_table(spark, data_dir, "landing_files"), prefix)


def _predict(
    train_runs: DataFrame,
    test_runs: DataFrame,
    jobs: DataFrame,
    outcome: OutcomePrior,
    model_dir: str | None,
    folder: str,
) -> DataFrame:
    if model_dir:
        return RunModel.load(jobs.sparkSession, model_dir).predict(test_runs, jobs)
    return RunModel.train(train_runs, jobs, outcome, f"{folder}/model").predict(
        test_runs, jobs
    )


def _read_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "etl_jobs")


def _read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_runs")


def _read_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cloud_resources")
