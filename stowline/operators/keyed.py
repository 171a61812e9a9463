"""Deduplicate rows by key. Partial aggregation reduces each key's versions before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, min_by, struct


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, as ordered by ``version_cols``."""
    return _deduplicate_by_key(df, key_cols, version_cols, max_by)


def earliest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the earliest row for each key, as ordered by ``version_cols``."""
    return _deduplicate_by_key(df, key_cols, version_cols, min_by)


def filter_newer_versions(
    incoming: DataFrame,
    existing: DataFrame,
    key_cols: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Return incoming rows with a new key, or with a newer version than the existing row."""
    existing_versions = existing.select(
        *key_cols, struct(*version_cols).alias("_stored")
    )
    return (
        incoming.join(existing_versions, list(key_cols), "left")
        .where(col("_stored").isNull() | (struct(*version_cols) > col("_stored")))
        .select(*incoming.columns)
    )


def _deduplicate_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    version_cols: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    payload = struct(*(name for name in df.columns if name not in key_cols))
    deduplicated = df.groupBy(*key_cols).agg(
        agg_func(payload, struct(*version_cols)).alias("_row")
    )
    return deduplicated.select(*key_cols, "_row.*").select(*df.columns)
