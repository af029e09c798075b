"""Predict the failure risk and duration of job runs from run history.

Both models have two parts. A regression on job settings and start hour gives a baseline, which
is the only estimate available for a new job. A per-job correction then adjusts that baseline,
gaining weight as the job's run history grows.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import null_to_zero, safe_divide
from tallyhouse.functions.dates import seconds_between
from tallyhouse.plans.inventory.runs import has_failed, has_succeeded
from tallyhouse.sources.reports import drafting
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import create_local_df

_SETTING_COLUMNS = (
    "engine_version",
    "worker_type",
    "number_of_workers",
    "max_capacity",
)
_FEATURES = ["hour", *_SETTING_COLUMNS]
_NUM_HASHED_FEATURES = 512
_RIDGE_REG_PARAM = 0.02
# Outliers from hung runs or clock errors are clipped to this distance from the job's median.
_MAX_DEVIATION = 1.0
_CORRECTIONS_SCHEMA = "job_name string, correction double"
# Number of risk bins used to approximate ROC AUC without sorting individual runs.
_RISK_STEPS = 10_000


@dataclass(frozen=True)
class OutcomePrior:
    """The default outcome with no runs, and the run count at which job history gets half weight."""

    without_history: float
    prior_runs: float


FAILURE_PRIOR = OutcomePrior(without_history=0.5, prior_runs=4.0)
LOG_SECONDS_PRIOR = OutcomePrior(without_history=6.0, prior_runs=0.15)


@dataclass(frozen=True)
class RunModel:
    """A fitted baseline regression and a table of per-job corrections."""

    general: PipelineModel
    corrections: DataFrame

    @classmethod
    def train(
        cls, runs: DataFrame, jobs: DataFrame, prior: OutcomePrior, folder: str
    ) -> "RunModel":
        """Fit a model to the runs' `outcome` column and save it to `folder`.

        Runs are read once and aggregated by job and hour; the model is fitted on those aggregates.
        """
        spark = runs.sparkSession
        job_window = Window.partitionBy("job_name")
        # Each job's weights sum to less than 1, so high-volume jobs cannot dominate the regression.
        weight = F.col("runs") / (F.sum("runs").over(job_window) + prior.prior_runs)
        median = F.median("outcome").over(job_window)
        clipped = _clamp(
            F.col("outcome"), median - _MAX_DEVIATION, median + _MAX_DEVIATION
        )
        hourly_stats = (
            runs.groupBy("job_name", F.hour("started_on").alias("hour"))
            .agg(F.count("*").alias("runs"), F.avg("outcome").alias("outcome"))
            .withColumns({"weight": weight, "outcome": clipped})
        )
        hourly_stats = materialize(
            _with_features(hourly_stats, _select_job_settings(jobs))
        )
        weak_prior_row = prior.without_history, 0.001
        prior_df = create_local_df(
            spark, [weak_prior_row], "outcome double, weight double"
        )
        baseline = _build_pipeline().fit(
            hourly_stats.unionByName(prior_df, allowMissingColumns=True)
        )
        residual = F.col("outcome") - F.col("expected")
        correction = F.sum(F.col("weight") * residual).alias("correction")
        corrections = (
            baseline.transform(hourly_stats).groupBy("job_name").agg(correction)
        )
        with drafting(spark, folder) as staging_dir:
            baseline.save(f"{staging_dir}/general")
            corrections.write.parquet(f"{staging_dir}/corrections")
        return cls(baseline, _read_corrections(spark, folder))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "RunModel":
        """Load the model that `train` saved to `folder`."""
        return cls(
            PipelineModel.load(f"{folder}/general"), _read_corrections(spark, folder)
        )

    def predict(self, runs: DataFrame, jobs: DataFrame) -> DataFrame:
        """Add a `predicted` outcome column, using only each run's job and start time."""
        # Materialize so the runs go through a single plain join, where Spark can split skewed jobs.
        profiles = materialize(
            _select_job_settings(jobs).join(self.corrections, "job_name", "full")
        )
        features = _with_features(
            runs.withColumn("hour", F.hour("started_on")), profiles
        )
        predicted = F.col("expected") + null_to_zero("correction")
        return self.general.transform(features).select(
            *runs.columns, predicted.alias("predicted")
        )


def label_failures(runs: DataFrame) -> DataFrame:
    """Return succeeded and failed runs, with `outcome` set to 1 for failure and 0 for success."""
    completed_runs = runs.filter(
        F.isnotnull("started_on") & (has_succeeded() | has_failed())
    )
    outcome = has_failed().cast("double").alias("outcome")
    return completed_runs.select("run_id", "job_name", "started_on", outcome)


def label_durations(runs: DataFrame) -> DataFrame:
    """Return successful runs with a positive duration, with `outcome` set to log(seconds)."""
    valid_runs = runs.filter(
        has_succeeded() & (F.col("completed_on") > F.col("started_on"))
    )
    seconds = seconds_between("started_on", "completed_on")
    outcome = F.log(seconds).alias("outcome")
    return valid_runs.select(
        "run_id", "job_name", "started_on", seconds.alias("seconds"), outcome
    )


def split_by_date(runs: DataFrame, cutoff_date: date) -> tuple[DataFrame, DataFrame]:
    """Split runs into those started before `cutoff_date` and those started on or after it."""
    is_before_cutoff = F.col("started_on") < F.lit(cutoff_date).cast("timestamp_ntz")
    return runs.filter(is_before_cutoff), runs.filter(~is_before_cutoff)


def to_failure_probabilities(predictions: DataFrame) -> DataFrame:
    """Convert failure predictions to probabilities by clipping them to [0, 1]."""
    risk = _clamp(F.col("predicted"), F.lit(0.0), F.lit(1.0))
    failed = F.col("outcome") == 1
    return predictions.select(
        "run_id", "job_name", failed.alias("failed"), risk.alias("risk")
    )


def to_duration_seconds(predictions: DataFrame) -> DataFrame:
    """Convert log-duration predictions to seconds."""
    return predictions.select(
        "run_id",
        "job_name",
        F.col("seconds").alias("actual_seconds"),
        F.exp("predicted").alias("predicted_seconds"),
    )


def evaluate_failure_risks(risks: DataFrame) -> DataFrame:
    """Return one row with the failure rate, mean predicted risk and ROC AUC."""
    risk_bins = risks.groupBy(F.round(F.col("risk") * _RISK_STEPS).alias("step")).agg(
        F.count_if("failed").alias("failed"),
        F.count_if(~F.col("failed")).alias("passed"),
        F.sum("risk").alias("risk"),
    )
    passed_below = F.sum("passed").over(Window.orderBy("step")) - F.col("passed") / 2
    failed, passed = F.sum("failed"), F.sum("passed")
    return risk_bins.withColumn("pairs_in_order", F.col("failed") * passed_below).agg(
        null_to_zero(failed + passed).alias("scored_runs"),
        safe_divide(failed, failed + passed).alias("failure_share"),
        safe_divide(F.sum("risk"), failed + passed).alias("mean_risk"),
        safe_divide(F.sum("pairs_in_order"), failed.cast("double") * passed).alias(
            "area_under_roc"
        ),
    )


def evaluate_duration_forecast(forecast: DataFrame) -> DataFrame:
    """Return one row with the mean absolute log error and share of runs within a factor of 2."""
    error = F.abs(F.log(F.col("predicted_seconds") / F.col("actual_seconds")))
    return forecast.agg(
        F.count("*").alias("scored_runs"),
        F.avg(error).alias("mean_log_error"),
        F.avg((error <= F.log(F.lit(2))).cast("int")).alias("within_factor_two"),
    )


def _clamp(value: Column, low: Column, high: Column) -> Column:
    return F.least(F.greatest(value, low), high)


def _build_pipeline() -> Pipeline:
    hasher = FeatureHasher(
        inputCols=_FEATURES, outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    regression = LinearRegression(
        labelCol="outcome",
        weightCol="weight",
        predictionCol="expected",
        regParam=_RIDGE_REG_PARAM,
        solver="normal",
    )
    return Pipeline(stages=[hasher, regression])


def _select_job_settings(jobs: DataFrame) -> DataFrame:
    return jobs.select("job_name", *_SETTING_COLUMNS)


def _with_features(df: DataFrame, jobs: DataFrame) -> DataFrame:
    """Join job settings and make every feature categorical, with null as its own category."""
    categories = {
        name: F.coalesce(F.col(name).cast("string"), F.lit("-")) for name in _FEATURES
    }
    return df.join(jobs, "job_name", "left").withColumns(categories)


def _read_corrections(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_CORRECTIONS_SCHEMA).parquet(f"{folder}/corrections")
