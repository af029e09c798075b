"""Reports on scheduled job runs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import safe_divide
from tallyhouse.functions.dates import seconds_between
from tallyhouse.operators.ranking import latest_per_key

SUCCEEDED = "SUCCEEDED"
FAILED_STATES = ("FAILED", "TIMEOUT")


def has_succeeded() -> Column:
    """Return whether the run succeeded."""
    return F.col("run_state") == SUCCEEDED


def has_failed() -> Column:
    """Return whether the run failed. Stopped and active runs are neither failures nor successes."""
    return F.col("run_state").isin(*FAILED_STATES)


def get_latest_runs(runs: DataFrame) -> DataFrame:
    """Return each job's latest run and its `runs` count. Also supports streaming DataFrames."""
    return latest_per_key(
        runs, ["job_name"], ["started_on", "run_id"], F.count("*").alias("runs")
    )


def summarize_daily_health(runs: DataFrame, jobs: DataFrame) -> DataFrame:
    """Aggregate outcomes and durations by start date and role; unknown jobs get a null role.

    Runs are pre-aggregated by job and day, so high-volume jobs don't become hot keys in the join.
    """
    seconds = seconds_between("started_on", "completed_on")
    duration = F.when(
        has_succeeded() & (F.col("completed_on") >= F.col("started_on")), seconds
    )
    succeeded = F.sum("succeeded")
    failed = F.sum("failed")
    return (
        runs.filter(F.isnotnull("started_on"))
        .withColumns(
            {"run_date": F.col("started_on").cast("date"), "seconds": duration}
        )
        .groupBy("job_name", "run_date")
        .agg(
            F.count("*").alias("runs"),
            F.count_if(has_succeeded()).alias("succeeded"),
            F.count_if(has_failed()).alias("failed"),
            F.count("seconds").alias("timed"),
            F.sum("seconds").alias("seconds"),
            F.max("seconds").alias("longest"),
        )
        .join(jobs.select("job_name", "role_arn"), "job_name", "left")
        .groupBy("run_date", "role_arn")
        .agg(
            F.sum("runs").alias("runs"),
            F.count("*").alias("jobs"),
            succeeded.alias("succeeded"),
            failed.alias("failed"),
            safe_divide(failed, succeeded + failed).alias("failure_rate"),
            safe_divide(F.sum("seconds"), F.sum("timed")).alias("mean_seconds"),
            F.max("longest").alias("max_seconds"),
        )
    )


def get_latest_failures(runs: DataFrame, jobs: DataFrame, n: int) -> DataFrame:
    """Return the `n` most recently started failed runs, with their role and first error line."""
    newest_first = [F.desc("started_on"), F.desc("run_id")]
    failures = runs.filter(has_failed()).orderBy(*newest_first).limit(n)
    ranked = failures.withColumn(
        "run_rank", F.row_number().over(Window.orderBy(*newest_first))
    )
    return ranked.join(jobs.select("job_name", "role_arn"), "job_name", "left").select(
        "run_rank",
        "run_id",
        "job_name",
        "role_arn",
        "run_state",
        "started_on",
        F.substring_index("error_message", "\n", 1).alias("error_line"),
    )
