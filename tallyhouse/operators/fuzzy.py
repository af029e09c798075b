"""Fuzzy name matching that uses blocking keys to avoid comparing all pairs.

Each candidate is split into segments. Two edits affect at most two segments, so a name within two
edits equals the candidate once those segments are removed from both. Each string therefore emits a
bounded number of keys regardless of its length, and an equi-join on them finds every close pair.

Candidates that differ in only two segments, such as short prefixes with a long common suffix, share
a key. Oversized blocks are split again on the removed segments, the only part where members differ.
"""

from functools import reduce
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import (
    materialize,
    materialize_with_metrics,
    stored_result,
)

MAX_EDITS = 2
CANDIDATES_PER_KEY = 32
_NUM_SEGMENTS = 12


@stored_result
def closest_names(names: DataFrame, candidates: DataFrame) -> DataFrame:
    """Match each distinct `name` to the closest distinct `candidate` within two edits, if any.

    Returns `name`, `candidate` and their Levenshtein `distance`. Ties are broken lexicographically.
    """
    is_exact = F.col("name") == F.col("candidate")
    candidates = materialize(candidates)
    exact_matches = names.join(candidates, is_exact).withColumn("distance", F.lit(0))
    fuzzy_matches = (
        generate_candidate_pairs(
            materialize(names.join(candidates, is_exact, "left_anti")), candidates
        )
        .withColumn("distance", F.levenshtein("name", "candidate", MAX_EDITS))
        .filter(F.col("distance") >= 0)
        .groupBy("name")
        .agg(F.min(F.struct("distance", "candidate")).alias("best"))
        .select("name", "best.candidate", "best.distance")
    )
    return exact_matches.select(*fuzzy_matches.columns).union(fuzzy_matches)


def generate_candidate_pairs(names: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return a superset of the (`name`, `candidate`) pairs within two edits. Pairs may repeat."""
    names, candidates = (
        df.selectExpr(column, f"{column} AS rest", "0L AS key")
        for df, column in ((names, "name"), (candidates, "candidate"))
    )
    # A block cannot be split further once the remaining text is no longer than the edit limit.
    is_oversized = f"count > {CANDIDATES_PER_KEY} AND left_out > {MAX_EDITS}"
    pair_dfs = []
    while True:
        # Each edit changes the length of its segment by -1, 0 or +1.
        names = _refine_blocking_keys(names, "name", growths=(-1, 0, 1))
        candidates = materialize(
            _refine_blocking_keys(candidates, "candidate", growths=(0,)).distinct()
        )
        block_sizes = candidates.groupBy(
            "key", F.length("rest").alias("left_out")
        ).count()
        oversized_keys, metrics = materialize_with_metrics(
            block_sizes.filter(is_oversized).select("key"), keys=F.count("*")
        )
        # Force a sort-merge join: Spark underestimates the exploded keys and would broadcast them.
        small_blocks = candidates.join(oversized_keys, "key", "left_anti").hint("merge")
        pair_dfs.append(names.join(small_blocks, "key").select("name", "candidate"))
        if not metrics["keys"]:
            return reduce(DataFrame.union, pair_dfs)
        names = materialize(names.join(oversized_keys, "key", "left_semi").distinct())
        candidates = candidates.join(oversized_keys, "key", "left_semi")


def _explode_pairs(pairs, first_col: str, second_col: str) -> Column:
    structs = ", ".join(
        f"named_struct('{first_col}', {a}, '{second_col}', {b})" for a, b in pairs
    )
    return F.expr(f"inline(array({structs}))")


def _refine_blocking_keys(
    df: DataFrame, column: str, growths: tuple[int, ...]
) -> DataFrame:
    """Hash all but two segments of `rest` into `key`. Those two segments become the new `rest`.

    Emits one row per segment pair and combination of length changes in `growths`.
    """
    first_idx = F.col("first_gap")
    second_idx = F.col("second_gap")
    base_length = F.length("rest") - F.col("first_growth") - F.col("second_growth")

    def get_offset(segment_idx: Column) -> Column:
        return F.floor(segment_idx.cast("bigint") * base_length / _NUM_SEGMENTS).cast(
            "int"
        )

    def get_substring(start: Column, stop: Column) -> Column:
        return F.substr("rest", start + 1, stop - start)

    first_start = get_offset(first_idx)
    first_stop = get_offset(first_idx + 1) + F.col("first_growth")
    second_start = get_offset(second_idx) + F.col("first_growth")
    second_stop = get_offset(second_idx + 1) + F.length("rest") - base_length
    key_parts = F.left("rest", first_start), get_substring(first_stop, second_start)
    key = F.xxhash64(
        "key",
        base_length,
        get_offset(first_idx + 1),
        *key_parts,
        F.substr("rest", second_stop + 1),
    )
    remainder = F.concat(
        get_substring(first_start, first_stop), get_substring(second_start, second_stop)
    )
    return (
        df.select(
            "*",
            _explode_pairs(
                combinations(range(_NUM_SEGMENTS), 2), "first_gap", "second_gap"
            ),
        )
        .select(
            "*",
            _explode_pairs(product(growths, repeat=2), "first_growth", "second_growth"),
        )
        .filter((first_start <= first_stop) & (second_start <= second_stop))
        .select(column, remainder.alias("rest"), key.alias("key"))
    )
