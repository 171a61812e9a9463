"""An equi-join that handles skewed join keys by broadcasting or salting.

Adaptive query execution can also split a skewed join, but not on the nullable side of an outer
join, nor when one side is an aggregate or the result is grouped by the join key.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Hashable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    grouping,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from stowline.functions.cells import column
from stowline.sources.sizing import fits_broadcast, get_shuffle_partitions

# Sampling only affects how rows are partitioned, never the join result.
SAMPLE_FRACTION = 0.01
_SALT_BUCKETS_PER_TASK = 4


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    unique_right: bool = False,
) -> DataFrame:
    """Perform a skew-aware ``left.join(right, key, how)`` for inner, left and right joins.

    A side within the session's broadcast threshold is broadcast. Otherwise skewed keys on either
    side are salted, and their matching rows are replicated to every salt bucket.
    Set ``unique_right`` if ``right`` has one row per key, to skip sampling it.
    """
    if how not in ("inner", "left", "right"):
        raise ValueError(f"unsupported join type {how!r}")
    output_cols = [key, *(name for name in left.columns + right.columns if name != key)]
    if how == "right":
        joined = skew_aware_join(right, left, key, "left")
    elif fits_broadcast(right):
        joined = left.join(broadcast(right), key, how)
    elif how == "inner" and fits_broadcast(left):
        joined = broadcast(left).join(right, key)
    else:
        right = right.where(col(key).isNotNull())
        right_buckets = {} if unique_right else find_skewed_keys(right, key)
        joined = salted_join(
            left, find_skewed_keys(left, key), right, right_buckets, key, how
        )
    return joined.select(*map(column, output_cols))


def find_skewed_keys(df: DataFrame, key: str) -> dict[Hashable, int]:
    """Map each skewed key, including null, to the number of salt buckets it needs.

    Only keys with more than an even share of the rows qualify, so the result size is bounded in
    proportion to the shuffle partition count, regardless of the data.
    """
    total_buckets = _SALT_BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    counts = (
        df.select(key)
        .sample(SAMPLE_FRACTION, seed=1)
        .rollup(key)
        .agg(F.count("*").alias("_rows"), grouping(key).alias("_is_total"))
        .orderBy(desc("_is_total"), desc("_rows"))
        .take(total_buckets + 1)
    )
    if not counts:
        return {}
    total, *top_keys = counts
    rows_per_bucket = max(total["_rows"] / total_buckets, 1)
    return {
        row[key]: 2 ** math.ceil(math.log2(row["_rows"] / rows_per_bucket))
        for row in top_keys
        if row["_rows"] > rows_per_bucket
    }


def salted_join(
    left: DataFrame,
    left_buckets: Mapping[Hashable, int],
    right: DataFrame,
    right_buckets: Mapping[Hashable, int],
    key: str,
    how: str,
) -> DataFrame:
    """Perform an inner or left join, salting each side by its given per-key bucket counts."""
    if not left_buckets and not right_buckets:
        return left.join(right, key, how)
    left_count = _salt_bucket_count(key, left_buckets)
    right_count = _salt_bucket_count(key, right_buckets)
    left = left.select(
        "*",
        _deterministic_salt(left_count).alias("_left"),
        _explode_salts(right_count).alias("_right"),
    )
    right = right.select(
        "*",
        _explode_salts(left_count).alias("_left"),
        _deterministic_salt(right_count).alias("_right"),
        lit(True).alias("_matched"),
    )
    # A key salted on the right always has a match, so drop left replicas that hit an empty bucket.
    should_keep = col("_matched").isNotNull() | (right_count == 1)
    joined = left.join(right, [key, "_left", "_right"], how).where(should_keep)
    return joined.drop("_left", "_right", "_matched")


def _salt_bucket_count(key: str, buckets_by_key: Mapping[Hashable, int]) -> Column:
    keys_by_count = defaultdict(list)
    for value, count in buckets_by_key.items():
        if value is not None:
            keys_by_count[count].append(value)
    cases = when(col(key).isNull(), buckets_by_key.get(None, 1))
    for count, values in keys_by_count.items():
        cases = cases.when(col(key).isin(values), count)
    return cases.otherwise(1)


def _deterministic_salt(num_buckets: Column) -> Column:
    """Return a hash-based salt, which unlike a random salt is stable across task retries."""
    return pmod(F.hash(spark_partition_id(), "*"), num_buckets)


def _explode_salts(num_buckets: Column) -> Column:
    return explode(sequence(lit(0), num_buckets - 1))
