"""Parquet write helpers for partitioning, range clustering and accepted/rejected outputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, spark_partition_id, xxhash64

from stowline.functions.cells import column
from stowline.sources.storage import escape_glob, make_folder, join_path

_MAX_FILES_PER_TASK = 32


def write_parquet(
    df: DataFrame,
    path: str,
    partition_keys: Sequence[str] = (),
    mode: str = "errorifexists",
) -> DataFrame:
    """Write Snappy-compressed Parquet partitioned by ``partition_keys`` and read the output back.

    There is no shuffle: each task writes one file per partition value it holds. Empty partition
    values are stored as null. ``mode`` is a Spark save mode, or ``"overwrite_partitions"`` for a
    dynamic partition overwrite, which replaces only the partitions present in ``df``.
    """
    dynamic_overwrite = mode == "overwrite_partitions"
    (
        df.write.mode("overwrite" if dynamic_overwrite else mode)
        .option("partitionOverwriteMode", "dynamic" if dynamic_overwrite else "static")
        .parquet(path, partitionBy=list(partition_keys), compression="snappy")
    )
    # Pass the schema so that partition values like "016" are not inferred as numbers.
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def rebalance_by_keys(df: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
    """Rebalance by the partition keys when their cardinality is high, to avoid small files.

    Spark's rebalance hint still splits a skewed key across multiple tasks.
    """
    if not partition_keys:
        return df
    cardinality = df.agg(approx_count_distinct(xxhash64(*partition_keys))).first()[0]
    return (
        df.hint("rebalance", *partition_keys)
        if cardinality > _MAX_FILES_PER_TASK
        else df
    )


def cluster_by_range(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Range-partition and sort so that output files' value ranges overlap only at the boundaries.

    This enables data skipping in place of an index: lookups prune row groups by their statistics.
    A hash tiebreaker spreads a skewed value across adjacent files, even if its rows are identical.
    """
    hashable_columns = [
        column(name)
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return (
        df.withColumn("_tie", xxhash64(spark_partition_id(), *hashable_columns))
        .repartitionByRange(*columns, "_tie")
        .drop("_tie")
        .sortWithinPartitions(*columns)
    )


def write_accepted_and_rejected(
    df: DataFrame, is_accepted: Column, path: str, partition_keys: Sequence[str] = ()
) -> tuple[str, str]:
    """Write accepted and rejected rows to separate directories in a single pass and commit.

    Returns the accepted and rejected paths. Both directories are created even if they are empty.
    """
    flagged_df = df.withColumn("accepted", is_accepted.eqNullSafe(True))
    flagged_df.write.parquet(
        path, partitionBy=["accepted", *partition_keys], compression="snappy"
    )
    output_dirs = join_path(path, "accepted=true"), join_path(path, "accepted=false")
    for output_dir in output_dirs:
        make_folder(df.sparkSession, output_dir)
    return output_dirs
