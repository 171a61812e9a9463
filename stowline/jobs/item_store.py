"""Persistent key-value store for orders, updated from batch-write requests."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, lit

from stowline.operators import items
from stowline.operators.items import KEY_COLUMNS, VERSION_COLUMNS
from stowline.operators.keyed import filter_newer_versions
from stowline.operators.ordering import with_global_row_number
from stowline.sources.parquet import cluster_by_range
from stowline.sources.sizing import estimate_partition_count, get_shuffle_partitions
from stowline.sources.storage import cached, escape_glob, join_path
from stowline.sources.stored_table import StoredTable


class ItemStore:
    """A store backed by two tables under ``path``: ``items``, and ``refused`` for rejects."""

    def __init__(
        self, spark: SparkSession, path: str, name: str = items.STORE_NAME
    ) -> None:
        self.name = name
        self.items = StoredTable(spark, join_path(path, "items"), KEY_COLUMNS)
        self.refused = StoredTable(spark, join_path(path, "refused"), VERSION_COLUMNS)

    def apply(self, requests_df: DataFrame) -> None:
        """Upsert whole items from requests with a ``batch_id`` and a JSON ``body``.

        A put takes effect only if it is newer than the stored version, so late, out-of-order and
        replayed requests are safe. Only the latest puts are written, sorted by key. Only keys and
        versions are read from existing items, and none if the requests are newer than all of them.
        """
        # Items are not inspected until they are written, so shuffle and cache them as JSON strings.
        entries_df = items.with_item_as_json(items.read_entries(requests_df, self.name))
        entries_df = items.drop_superseded_puts(entries_df)
        with cached(entries_df):
            rejected_df = items.get_rejected_entries(items.with_item_as_map(entries_df))
            self.refused.upsert(rejected_df.hint("rebalance"))
            puts_df = entries_df.where(col("refusal").isNull()).select(
                *KEY_COLUMNS, *VERSION_COLUMNS, "item"
            )
            if self.items.exists():
                existing_df = self.items.lookup(
                    puts_df, where=_may_supersede_puts(puts_df)
                )
                # Spark does not coalesce small cached partitions, and each would become a file.
                if (
                    num_partitions := estimate_partition_count(entries_df)
                ) < get_shuffle_partitions(entries_df.sparkSession):
                    puts_df = puts_df.coalesce(num_partitions)
                upserts_df = filter_newer_versions(
                    puts_df, existing_df, KEY_COLUMNS, VERSION_COLUMNS
                ).sortWithinPartitions(*KEY_COLUMNS)
            else:
                upserts_df = cluster_by_range(puts_df, KEY_COLUMNS)
            self.items.upsert(items.with_item_as_map(upserts_df))

    def scan(self, *columns: Column | str) -> DataFrame:
        """Return the key, version and full ``item`` map of every item.

        If ``columns`` are given, only the key and those expressions are shuffled and returned.
        """
        return self.items.read(*columns)

    def lookup(self, clientid: str) -> DataFrame:
        """Return one client's items, using Parquet statistics to skip other clients' row groups."""
        return self.scan().where(col("clientid") == clientid)

    def next_batch_id(self) -> int:
        """Return a batch id greater than that of any stored item or rejected entry."""
        table_dfs = [
            table.read() for table in (self.items, self.refused) if table.exists()
        ]
        return 1 + max(
            (df.agg(F.max("batch_id")).first()[0] or 0 for df in table_dfs), default=0
        )


def read_request_files(
    spark: SparkSession, paths: Sequence[str], first_id: int = 1
) -> DataFrame:
    """Read JSON requests, numbered from ``first_id`` in ``paths`` order, then by file path."""
    file_dfs = (
        spark.read.text(
            escape_glob(path), wholetext=True, recursiveFileLookup=True
        ).select(
            lit(path_index).alias("listed"),
            "_metadata.file_path",
            col("value").alias("body"),
        )
        for path_index, path in enumerate(paths)
    )
    numbered_df = with_global_row_number(
        reduce(DataFrame.union, file_dfs), ["listed", "file_path"], "place"
    )
    return numbered_df.select((col("place") + first_id - 1).alias("batch_id"), "body")


def _may_supersede_puts(puts_df: DataFrame) -> Column:
    """Build a predicate for stored items recent enough to supersede any of the puts.

    It compares against a literal, so predicate pushdown can skip the row groups of earlier batches.
    """
    earliest_put = (
        puts_df.select("batch_id").orderBy(asc_nulls_first("batch_id")).first()
    )
    if earliest_put is None or earliest_put.batch_id is None:
        return lit(True)
    return col("batch_id") >= earliest_put.batch_id
