"""Storage reports based on `landing_files`. An *object* is identified by its bucket and key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.paths import base_name, parent_folder
from tallyhouse.operators.naming import assign_free_names
from tallyhouse.operators.ranking import latest_per_key
from tallyhouse.sources.files import ARRIVAL_ORDER, filter_files_by_prefix


def list_pending_files(
    landing_files: DataFrame, bucket: str, folder: str, suffix: str
) -> DataFrame:
    """Recursively list the objects under `folder` whose key ends with `suffix`.

    Objects whose latest arrival is empty are excluded. `output_name` is the file name after
    decompression or decryption.
    """
    arrivals = filter_files_by_prefix(landing_files, folder).filter(
        (F.col("bucket_name") == bucket) & F.col("object_key").endswith(suffix)
    )
    objects = latest_per_key(
        arrivals.drop("bucket_name"),
        ["object_key"],
        ARRIVAL_ORDER,
        F.count("*").alias("arrivals"),
    )
    file_name = base_name("object_key")
    return objects.filter(F.col("size_bytes") > 0).select(
        "object_key",
        parent_folder("object_key").alias("folder"),
        file_name.alias("file_name"),
        F.left(file_name, F.length(file_name) - len(suffix)).alias("output_name"),
        "size_bytes",
        "arrived_at",
        "arrivals",
    )


def plan_flat_copy(landing_files: DataFrame, prefix: str = "") -> DataFrame:
    """Assign unique file names, in key order, for copying each bucket into a single folder."""
    objects = (
        filter_files_by_prefix(landing_files, prefix)
        .select(
            F.col("bucket_name").alias("folder"), F.col("object_key").alias("source")
        )
        .distinct()
    )
    copy_plan = assign_free_names(objects.withColumn("file_name", base_name("source")))
    return copy_plan.toDF("bucket_name", "object_key", "file_name", "flat_name")
