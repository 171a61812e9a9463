"""Helpers for expensive per-row operations, such as parsing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct

from stowline.sources.sizing import estimate_size_bytes

# Spark's minimum file split size. A compressed split of this size can still hold many rows.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 128 << 10


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input if that would at least double its estimated parallelism."""
    size_bytes = estimate_size_bytes(df)
    target_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        size_bytes // _MIN_BYTES_PER_TASK,
    )
    scan_partitions = 1 + size_bytes // _MIN_SPLIT_BYTES
    return (
        df.repartition(target_partitions)
        if target_partitions >= 2 * scan_partitions
        else df
    )


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated only once, even if a downstream filter references them.

    Catalyst pushes a filter below a projection by inlining the expressions, which evaluates them
    twice. Emitting the columns from a generator prevents this predicate pushdown.
    """
    values = struct(*(expr.alias(name) for name, expr in columns.items()))
    return df.select("*", inline(array(values)))
