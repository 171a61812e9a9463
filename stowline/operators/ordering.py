"""Ranking and row numbering without sorting an entire table or a skewed group in one task."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    from_json,
    get,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from stowline.operators.joins import find_skewed_keys
from stowline.sources.storage import materialize

SortOrder = Sequence[Column | str]

# monotonically_increasing_id() stores the row index in these low bits and the partition ID above.
_ROW_BITS = 33


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: SortOrder,
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based rank in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so even huge groups shuffle few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= limit)


def with_global_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add a global 1-based row number. ``order_by`` should not produce large groups of ties.

    The data is range-partitioned and sorted within partitions. Only the per-partition row counts
    are collected to the driver, to compute each partition's starting offset.
    """
    sorted_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_range", spark_partition_id())
        .withColumn(
            output_col, monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
        )
    )
    row_counts = dict(sorted_df.groupBy("_range").count().collect())
    preceding_counts = (
        row_counts.get(index, 0) for index in range(max(row_counts, default=0))
    )
    # Use a single literal: ``F.array`` would need a JVM call for each of thousands of partitions.
    offsets = from_json(
        lit(json.dumps([*accumulate(preceding_counts, initial=1)])), "array<bigint>"
    )
    return sorted_df.withColumn(
        output_col, get(offsets, col("_range")) + col(output_col)
    ).drop("_range")


def with_row_number_and_lag(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    row_number_col: str,
    lag_cols: Mapping[str, str],
) -> DataFrame:
    """Compute ``row_number`` and ``lag`` per group, for groups of any size.

    Adds a 1-based ``row_number_col`` and, for each ``{target: source}`` in ``lag_cols``, the
    previous row's ``source`` as ``target``. ``order_by`` must be unique within a group.

    Most groups use a regular window. Only skewed groups too large for one task are
    range-partitioned.
    """
    lag_struct = struct(
        *(col(source).alias(target) for target, source in lag_cols.items())
    )
    group_hash = xxhash64(*group_by)
    skewed_hashes = list(
        find_skewed_keys(df.select(group_hash.alias("group")), "group")
    )
    is_skewed = group_hash.isin(skewed_hashes)
    numbered_df = _number_rows(df.where(~is_skewed), group_by, order_by, lag_struct)
    if skewed_hashes:
        skewed_df = _number_rows_by_range(
            df.where(is_skewed), group_by, order_by, lag_struct
        )
        numbered_df = numbered_df.unionByName(skewed_df)
    lag_exprs = (col("_prior")[target].alias(target) for target in lag_cols)
    return numbered_df.select(
        *df.columns, col("_place").alias(row_number_col), *lag_exprs
    )


def _number_rows(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], lag_struct: Column
) -> DataFrame:
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    row_number = F.row_number().over(window).cast("bigint")
    return df.withColumns(
        {"_place": row_number, "_prior": lag(lag_struct).over(window)}
    )


def _number_rows_by_range(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], lag_struct: Column
) -> DataFrame:
    """Number rows per range partition, carrying group offsets and lag values across boundaries."""
    partitioned_df = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    ).withColumn("_group", struct(*group_by))
    group_window = Window.partitionBy("_group").orderBy("_range")
    boundaries_df = (
        partitioned_df.groupBy("_range", "_group")
        .agg(
            count("*").alias("_size"),
            max_by(lag_struct, struct(*order_by)).alias("_last"),
        )
        .select(
            "_range",
            "_group",
            (F.sum("_size").over(group_window) - col("_size")).alias("_rows_before"),
            lag("_last").over(group_window).alias("_row_before"),
        )
        .where(col("_rows_before") > 0)
    )
    # At most one group spans each partition boundary, which bounds the broadcast size.
    return (
        _number_rows(partitioned_df, ["_range", *group_by], order_by, lag_struct)
        .join(broadcast(boundaries_df), ["_range", "_group"], "left")
        .select(
            *df.columns,
            (col("_place") + coalesce("_rows_before", lit(0))).alias("_place"),
            coalesce("_prior", "_row_before").alias("_prior"),
        )
    )
