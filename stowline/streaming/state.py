"""Streaming state persisted in the output tables.

Spark bounds its state store with a watermark, which drops late data. These jobs count every row
however late it arrives, so per-row state would grow without bound on the executors. State is
stored in Parquet instead. For tables whose key starts with ``epoch_hour``, a batch reads only
the last few writes and the hourly partitions it affects.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame

from stowline.sources.storage import cached, join_path
from stowline.sources.stored_table import StoredTable

HOUR_COLUMN = "epoch_hour"


def output_table(
    stream: DataFrame,
    output: str,
    name: str,
    key: Sequence[str] = (),
    layout: Sequence[str] = (),
) -> StoredTable:
    """Return the named table under the job's ``output`` directory."""
    partition_by_hour = list(key[:1]) == [HOUR_COLUMN]
    return StoredTable(
        stream.sparkSession, join_path(output, name), key, layout, partition_by_hour
    )


@contextmanager
def unseen(table: StoredTable, rows: DataFrame) -> Iterator[DataFrame]:
    """Yield distinct rows whose key is not in the table. Rows sharing a key must be identical."""
    if not table.exists():
        yield rows.distinct()
        return
    with cached(rows):
        yield rows.distinct().join(table.lookup(rows), table.key, "left_anti").select(
            *rows.columns
        )


def merge_aggregates(
    table: StoredTable,
    partial_df: DataFrame,
    agg_funcs: Mapping[str, Callable[[str], Column]],
    token: str,
    derived_columns: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Merge partial aggregates (one row per key) into the table and return those keys' new totals.

    ``agg_funcs`` maps each metric to the aggregate function that combines it with its stored
    value. ``derived_columns``, such as a mean, are computed from the totals and stored with them.
    """

    def upsert_totals(totals_df: DataFrame) -> DataFrame:
        return table.upsert(
            sort_by_hour(totals_df.withColumns(dict(derived_columns or {}))), token
        )

    if not table.exists():
        return upsert_totals(partial_df)
    with cached(partial_df):
        existing_df = table.lookup(partial_df)
        grouped = partial_df.union(existing_df.select(*partial_df.columns)).groupBy(
            *table.key
        )
        return upsert_totals(
            grouped.agg(
                *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
            )
        )


def sort_by_hour(rows: DataFrame) -> DataFrame:
    """Sort each partition by hour, if present, so reads filtered by hour can skip Parquet pages."""
    return (
        rows.sortWithinPartitions(HOUR_COLUMN) if HOUR_COLUMN in rows.columns else rows
    )
