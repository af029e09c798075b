"""Resolve file name collisions with numeric suffixes, as if the files were copied sequentially.

Files with the same name form a *name group* and take the group's free *slots* in order: slot 0 is
`a.csv`, slot 1 is `a_1.csv`, and so on. Groups can collide in only one way: slot k of one group is
slot 0 of the group whose original name is `a_k.csv`, and goes to whichever reaches it first. Once
these *collisions* are resolved, a file's slot follows from counting the files and taken slots
before it, so no group has to be processed sequentially in a single task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import null_to_zero
from tallyhouse.functions.paths import extension, stem
from tallyhouse.operators.ranking import number_rows, running_total
from tallyhouse.sources.scratch import (
    materialize,
    materialize_with_metrics,
    stored_result,
)

_NAME_GROUP_KEYS = ["folder", "stem", "extension"]
_SUFFIXED_STEM = r"(?s)\A(.*)_([1-9][0-9]{0,17})\z"


@stored_result
def assign_free_names(files: DataFrame, slots_per_task: int = 1_000_000) -> DataFrame:
    """Add a `free_name` column to `files(folder, source, file_name)`.

    Names are assigned in order of `source`, which must be unique within a folder. A file keeps its
    name if available, and otherwise gets `<stem>_<k><extension>` for the smallest free k >= 1.
    """
    parsed_files = materialize(
        files.select(
            "folder",
            "source",
            stem("file_name").alias("stem"),
            extension("file_name").alias("extension"),
        )
    )
    collisions, metrics = materialize_with_metrics(
        _find_name_collisions(parsed_files), contests=F.count("*")
    )
    is_file = F.isnull("slot")
    # For a file row, this is its position in the group. For a collision row, it is the number of
    # the group's files that precede the colliding file.
    running_counts = running_total(
        parsed_files.unionByName(collisions, allowMissingColumns=True),
        _NAME_GROUP_KEYS,
        [F.col("source")],
        is_file.cast("int"),
        "files_so_far",
    )
    if metrics["contests"]:
        running_counts = materialize(running_counts)
        taken_slots = _find_taken_slots(running_counts.where(~is_file), slots_per_task)
        files_and_slots = running_counts.where(is_file).unionByName(
            taken_slots, allowMissingColumns=True
        )
        order_by = [F.col("files_so_far"), F.asc_nulls_first("slot")]
        ranked_files = number_rows(
            files_and_slots, _NAME_GROUP_KEYS, order_by, "place"
        ).where(is_file)
    else:
        ranked_files = running_counts.withColumnRenamed("files_so_far", "place")
    suffix = F.when(
        F.col("place") > 1, F.concat(F.lit("_"), F.col("place") - 1)
    ).otherwise("")
    return ranked_files.select(
        "folder",
        "source",
        F.concat("stem", "extension").alias("file_name"),
        F.concat("stem", suffix, "extension").alias("free_name"),
    )


def _find_name_collisions(parsed_files: DataFrame) -> DataFrame:
    """Find each group's `slot`s that match the name of another group's first file, at `source`."""
    name_groups = parsed_files.groupBy(*_NAME_GROUP_KEYS).agg(
        F.min("source").alias("source")
    )
    candidates = name_groups.where(F.col("stem").rlike(_SUFFIXED_STEM)).select(
        "folder",
        "source",
        F.regexp_extract("stem", _SUFFIXED_STEM, 1).alias("stem"),
        "extension",
        F.regexp_extract("stem", _SUFFIXED_STEM, 2).try_cast("bigint").alias("slot"),
    )
    return candidates.join(name_groups, _NAME_GROUP_KEYS, "left_semi")


def _find_taken_slots(collisions: DataFrame, slots_per_task: int) -> DataFrame:
    """Return each `slot` a group must skip, with the number of its files named before that slot.

    A collision's outcome depends on how many of the group's lower slots are taken, including slot
    0, which itself depends on a collision. Blocks of slots are therefore resolved in parallel from
    an estimate of that count, iterating to a fixed point. Dependencies only run from shorter names
    and lower slots to longer and higher ones, so this converges, usually after two iterations.
    """
    block_keys = [*_NAME_GROUP_KEYS, "block"]
    colliding_stem = F.concat_ws("_", "stem", "slot").alias("stem")
    estimates = collisions.select(
        *_NAME_GROUP_KEYS,
        F.expr(f"slot div {slots_per_task}").alias("block"),
        "slot",
        "files_so_far",
        F.lit(0).cast("bigint").alias("lost_before_block"),
    )
    while True:
        resolved = materialize(_resolve_collision_blocks(estimates, block_keys))
        is_taken = F.col("reached_after").isNotNull()
        displaced_groups = resolved.where(~is_taken).select(
            "folder", colliding_stem, "extension"
        )
        group_window = Window.partitionBy(*_NAME_GROUP_KEYS).orderBy("block")
        taken_before_block = (
            F.sum("lost").over(group_window)
            - F.col("lost")
            + null_to_zero("lost_own_name")
        )
        block_estimates = (
            resolved.groupBy(*block_keys)
            .agg(F.count("reached_after").alias("lost"))
            .join(
                displaced_groups.withColumn("lost_own_name", F.lit(1)),
                _NAME_GROUP_KEYS,
                "left",
            )
            .select(*block_keys, taken_before_block.alias("new_guess"))
        )
        updated, change_metrics = materialize_with_metrics(
            estimates.join(block_estimates, block_keys),
            guesses=F.count(
                F.when(F.col("new_guess") != F.col("lost_before_block"), 1)
            ),
        )
        if not change_metrics["guesses"]:
            break
        estimates = updated.withColumn("lost_before_block", F.col("new_guess")).drop(
            "new_guess"
        )
    return (
        resolved.where(is_taken)
        .select(*_NAME_GROUP_KEYS, "slot", F.col("reached_after").alias("files_so_far"))
        .union(displaced_groups.select(*_NAME_GROUP_KEYS, F.lit(0), F.lit(0)))
    )


def _resolve_collision_blocks(
    collisions: DataFrame, block_keys: list[str]
) -> DataFrame:
    """Add `reached_after`: the number of files named before a taken slot, or null if it is free."""

    def resolve_block(pdf):
        pdf = pdf.sort_values("slot")
        taken_count = int(pdf["lost_before_block"].iloc[0])
        reached_after = []
        for slot, preceding_count in zip(pdf["slot"], pdf["files_so_far"], strict=True):
            assigned_count = slot - taken_count
            is_taken = assigned_count >= preceding_count
            reached_after.append(assigned_count if is_taken else -1)
            taken_count += is_taken
        return pdf.assign(reached_after=reached_after)

    schema = f"{collisions.schema.toDDL()}, reached_after bigint"
    resolved = collisions.groupBy(*block_keys).applyInPandas(resolve_block, schema)
    return resolved.withColumn("reached_after", F.nullif("reached_after", F.lit(-1)))
