"""Tests for inventory report output files and forecast accuracy."""

import math
from bisect import bisect_left, bisect_right
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans.inventory import definitions, jobs, resources, tagging
from tallyhouse.sources.tables import read_table
from tests.brute_force import resolve_name_collisions
from tests.support import assert_same_rows, csv_records, collect_sorted_rows, run_sql

SCORED_RUNS_FILTER = "started_on >= '2024-10-01'"
RUN_DURATIONS_SQL = """
    SELECT run_id, epoch(completed_on - started_on) FROM job_runs
    WHERE run_state = 'SUCCEEDED' AND completed_on > started_on
"""
RUN_OUTCOMES_SQL = """
    SELECT run_id, run_state <> 'SUCCEEDED' FROM job_runs
    WHERE run_state IN ('SUCCEEDED', 'FAILED', 'TIMEOUT')
"""


def test_role_csvs_include_tag_columns_and_preserve_multiline_errors(
    spark, awkward_dir, tmp_path
):
    inventory = jobs.job_inventory_by_role(
        spark, awkward_dir, output_dir=str(tmp_path)
    ).collect()
    paths = list(tmp_path.glob("job_inventory/*.csv"))
    assert len(paths) == len({job.role_arn for job in inventory})
    assert sum(path.name.startswith("ingest-") for path in paths) == 2

    records_by_job = {}
    for header, *rows in map(csv_records, paths):
        records_by_job |= {row[0]: dict(zip(header, row, strict=True)) for row in rows}
    assert len(records_by_job) == len(inventory)
    assert any("\n" in job.last_run_error for job in inventory)
    for job in inventory:
        record = records_by_job[job.job_name]
        assert list(record) == [
            *definitions.INVENTORY_HEADER.values(),
            *job.tag_columns,
        ]
        assert [record[name] for name in job.tag_columns] == job.tag_values
        assert record["LastRunErrorMessage"] == job.last_run_error


def test_large_role_is_written_as_multiple_part_files_with_headers(
    spark, data_dir, tmp_path
):
    single_role_df = read_table(spark, data_dir, "etl_jobs").withColumn(
        "role_arn", F.lit("role/all")
    )
    tagged_df = definitions.with_tag_columns(single_role_df)
    definitions.write_role_files(
        tagged_df, definitions.TAG_REPORT_HEADER, str(tmp_path / "roles")
    )
    (role_dir,) = (tmp_path / "roles").iterdir()
    part_files = list(map(csv_records, role_dir.glob("*.csv")))
    assert len(part_files) > 1
    assert {records[0][0] for records in part_files} == {"JobName"}
    job_names = [(row[0],) for records in part_files for row in records[1:]]
    assert sorted(job_names) == collect_sorted_rows(single_role_df, "job_name")


def test_flat_reports_write_expected_headers_and_rows(spark, awkward_dir, tmp_path):
    clusters_df = jobs.cluster_inventory(spark, awkward_dir, str(tmp_path))
    header, *rows = csv_records(tmp_path / "clusters")
    assert header == list(resources.CLUSTER_HEADER.values())
    expected = [
        ["" if cell is None else str(cell) for cell in row]
        for row in collect_sorted_rows(clusters_df)
    ]
    assert sorted(rows) == expected

    outdated_df = jobs.jobs_below_version(spark, awkward_dir, output_dir=str(tmp_path))
    header, *rows = csv_records(tmp_path / "jobs_below_version_3")
    assert header == ["Job Name", "Engine Version"]
    assert sorted(map(tuple, rows)) == collect_sorted_rows(outdated_df)


def test_rerun_overwrites_report_and_archives_previous_version(
    spark, awkward_dir, tmp_path
):
    jobs.job_inventory_by_role(spark, awkward_dir, output_dir=str(tmp_path))
    role = jobs.job_inventory_by_role(spark, awkward_dir).first().role_arn
    jobs.job_inventory_by_role(spark, awkward_dir, [role], str(tmp_path))
    assert len(list(tmp_path.glob("job_inventory/*.csv"))) == 1
    assert len(list(tmp_path.glob("_earlier/job_inventory-*/*.csv"))) > 1
    for _ in range(2):
        clusters_df = jobs.cluster_inventory(spark, awkward_dir, str(tmp_path))
    assert len(csv_records(tmp_path / "clusters")) == clusters_df.count() + 1


def test_empty_reports_write_no_files(spark, awkward_dir, tmp_path):
    jobs.job_inventory_by_role(spark, awkward_dir, ["role/unused"], str(tmp_path))
    jobs.job_tag_report(spark, awkward_dir, "role/unused", str(tmp_path))
    jobs.jobs_below_version(spark, awkward_dir, 0, str(tmp_path))
    assert not list(tmp_path.rglob("*.csv"))


def test_tag_updates_are_idempotent(spark, awkward_dir):
    def group_tags_by_bucket(tags_df):
        tag_list = F.collect_list(F.struct("tag_key", "tag_value")).alias("tags")
        return tags_df.groupBy("resource_id", F.lit("bucket").alias("kind")).agg(
            tag_list
        )

    updated_df = jobs.bucket_tag_update(spark, awkward_dir)
    rerun_df = tagging.set_tag_on_all_buckets(
        group_tags_by_bucket(updated_df), "retention", "7y"
    )
    assert collect_sorted_rows(rerun_df) == collect_sorted_rows(
        updated_df.withColumn("tag_change", F.lit("kept"))
    )
    reset_df = jobs.bucket_pii_reset(spark, awkward_dir)
    assert not reset_df.isEmpty()
    assert tagging.reset_pii_tags(group_tags_by_bucket(reset_df)).isEmpty()


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir", "empty_dir"])
def test_flat_names_match_sequential_collision_resolution(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    _, objects = run_sql(
        input_dir,
        """SELECT DISTINCT bucket_name, object_key, split_part(object_key, '/', -1)
        FROM landing_files WHERE object_key NOT LIKE '%/'""",
    )
    assert_same_rows(
        collect_sorted_rows(jobs.storage_flat_names(spark, input_dir)),
        resolve_name_collisions(objects),
    )


def test_failure_risk_meets_auc_and_calibration_thresholds_on_holdout(
    spark, data_dir, tmp_path
):
    risks_df = jobs.job_failure_risk(spark, data_dir, output_dir=str(tmp_path))
    predictions = collect_sorted_rows(risks_df, "risk", "failed")
    success_risks = [risk for risk, failed in predictions if not failed]
    doubled_ranks = [
        bisect_left(success_risks, risk) + bisect_right(success_risks, risk)
        for risk, failed in predictions
        if failed
    ]
    auc = fmean(doubled_ranks) / 2 / len(success_risks)
    assert len(predictions) >= 500
    assert auc >= 0.65
    assert abs(fmean(risk - failed for risk, failed in predictions)) <= 0.05
    metrics = dict(zip(*csv_records(tmp_path / "failure_risk/quality"), strict=True))
    assert float(metrics["area_under_roc"]) == pytest.approx(auc, abs=0.001)


def test_saved_duration_model_beats_mean_baseline_on_holdout(spark, data_dir, tmp_path):
    initial_forecast_df = jobs.job_duration_forecast(
        spark, data_dir, output_dir=str(tmp_path)
    )
    model_dir = str(tmp_path / "duration_forecast/model")
    forecast_df = jobs.job_duration_forecast(spark, data_dir, model_dir=model_dir)
    assert_same_rows(
        collect_sorted_rows(forecast_df), collect_sorted_rows(initial_forecast_df)
    )

    _, training_runs = run_sql(
        data_dir, f"{RUN_DURATIONS_SQL} AND NOT {SCORED_RUNS_FILTER}"
    )
    mean_log_duration = fmean(math.log(seconds) for _, seconds in training_runs)
    predictions = collect_sorted_rows(
        forecast_df, "actual_seconds", "predicted_seconds"
    )
    mean_log_error = fmean(
        abs(math.log(predicted / actual)) for actual, predicted in predictions
    )
    assert len(predictions) >= 500
    assert mean_log_error <= 0.6 * fmean(
        abs(mean_log_duration - math.log(actual)) for actual, _ in predictions
    )
    metrics = dict(
        zip(*csv_records(tmp_path / "duration_forecast/quality"), strict=True)
    )
    assert float(metrics["mean_log_error"]) == pytest.approx(mean_log_error)


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_every_holdout_run_has_a_prediction(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    risks_df = jobs.job_failure_risk(spark, input_dir).filter("risk BETWEEN 0 AND 1")
    _, expected_outcomes = run_sql(
        input_dir, f"{RUN_OUTCOMES_SQL} AND {SCORED_RUNS_FILTER}"
    )
    assert_same_rows(
        collect_sorted_rows(risks_df, "run_id", "failed"), expected_outcomes
    )
    forecast_df = jobs.job_duration_forecast(spark, input_dir).filter(
        "predicted_seconds > 0"
    )
    _, expected_durations = run_sql(
        input_dir, f"{RUN_DURATIONS_SQL} AND {SCORED_RUNS_FILTER}"
    )
    assert_same_rows(
        collect_sorted_rows(forecast_df, "run_id", "actual_seconds"), expected_durations
    )
