"""Check and enforce NOT NULL, length, primary key and foreign key constraints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    length,
    lit,
    struct,
    to_json,
    when,
)

from stowline.functions.cells import any_of
from stowline.functions.cells import column as column_named
from stowline.operators.joins import skew_aware_join
from stowline.schemas.spec import TableSpec
from stowline.sources.storage import materialize

LOADED = "loaded"


def null_counts(rows: DataFrame, table: TableSpec) -> DataFrame:
    """Return ``column_name``, ``row_count``, ``null_count`` and ``passed`` per required column."""
    column_stats = [
        struct(
            lit(field.name).alias("column_name"),
            count("*").alias("row_count"),
            (count("*") - count(field.name)).alias("null_count"),
        )
        for field in table.fields
        if field.required
    ]
    counts = rows.agg(array(*column_stats).alias("counts")).select(inline("counts"))
    return counts.withColumn("passed", col("null_count") == 0)


def find_key_violations(rows: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return keys that contain a null or are duplicated, with ``violation`` and ``row_count``."""
    has_null_key = _any_null(key_cols)
    violation = when(has_null_key, "null_key").otherwise("duplicate_key")
    return (
        rows.groupBy(*key_cols)
        .agg(count("*").alias("row_count"))
        .where(has_null_key | (col("row_count") > 1))
        .select(*key_cols, violation.alias("violation"), "row_count")
    )


def split_by_key_validity(
    rows: DataFrame, key_cols: Sequence[str], existing: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that satisfy a primary key constraint and those that violate it.

    A row is invalid if its key contains a null, appears in another row (even an identical one)
    or is already in ``existing``. Only the key columns are shuffled to find duplicates.
    """
    keys = (
        rows.select(*key_cols)
        if existing is None
        else rows.select(*key_cols).union(existing.select(*key_cols))
    )
    duplicate_keys = materialize(
        find_key_violations(keys.dropna(), key_cols).select(*key_cols)
    )
    keyed_rows = rows.where(~_any_null(key_cols))
    columns = list(map(column_named, rows.columns))
    valid, duplicates = (
        keyed_rows.join(duplicate_keys, list(key_cols), how).select(*columns)
        for how in ("left_anti", "left_semi")
    )
    return valid, duplicates.union(rows.where(_any_null(key_cols)))


def find_orphan_keys(
    children: DataFrame, column: str, parents: DataFrame, parent_key: str
) -> DataFrame:
    """Return ``missing_key`` and ``row_count`` for non-null ``column`` values with no parent.

    Both sides are reduced to one row per key before the join, so hot keys cause no skew.
    """
    child_keys = (
        children.where(col(column).isNotNull())
        .groupBy(col(column).alias("missing_key"))
        .agg(count("*").alias("row_count"))
    )
    parent_keys = parents.select(col(parent_key).alias("missing_key")).distinct()
    return child_keys.join(parent_keys, "missing_key", "left_anti")


def overlong_values(rows: DataFrame, table: TableSpec) -> DataFrame:
    """Return the distinct values that exceed their column's maximum length, in a single scan."""
    length_checks = [
        struct(
            lit(field.name).alias("column_name"),
            col(field.name).alias("cell_value"),
            lit(field.max_length).alias("max_length"),
            length(field.name).alias("actual_length"),
        )
        for field in table.fields
        if field.max_length
    ]
    return (
        rows.where(_exceeds_max_length(table))
        .select(inline(array(*length_checks)))
        .where(col("actual_length") > col("max_length"))
        .groupBy("column_name", "cell_value", "max_length", "actual_length")
        .agg(count("*").alias("row_count"))
    )


def enforce_constraints(
    rows: DataFrame,
    table: TableSpec,
    parent_keys: Mapping[str, DataFrame] | None = None,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Validate rows against a table's constraints and set ``outcome`` to the first that applies:

    - "null_key", "missing_value" or "too_long": the row violates a row-level constraint;
    - "repeated_row": an extra copy of an identical row;
    - "key_conflict": distinct rows share its key, and none takes precedence;
    - "key_taken": its key is already in ``existing``;
    - "unknown_<column>": a foreign key is not in the parent table's ``parent_keys``;
    - "loaded".

    Extra copies of a row are collapsed into one row, and ``copies`` is the number of input rows
    each output row represents. Full rows are shuffled only for duplicate keys.
    """
    required_cols = [field.name for field in table.fields if field.required]
    row_error = (
        when(_any_null(table.primary_key), "null_key")
        .when(_any_null(required_cols), "missing_value")
        .when(_exceeds_max_length(table), "too_long")
    )
    validated = rows.select(
        *table.columns,
        row_error.alias("outcome"),
        lit(1).cast("bigint").alias("copies"),
        _primary_key_column(table).alias("_key"),
    )
    validated = _resolve_duplicate_keys(validated, table)
    if existing is not None:
        incoming_keys = validated.select("_key").distinct()
        collisions = existing.select(_primary_key_column(table).alias("_key")).join(
            incoming_keys, "_key", "left_semi"
        )
        validated = _validate_by_lookup(
            validated, "_key", collisions, refuse_if_found=True, outcome="key_taken"
        )
    for foreign_key in table.foreign_keys:
        valid_keys = (parent_keys or {})[foreign_key.parent]
        outcome = "unknown_" + foreign_key.column.removesuffix("id").rstrip("_")
        validated = _validate_by_lookup(
            validated,
            foreign_key.column,
            valid_keys,
            refuse_if_found=False,
            outcome=outcome,
        )
    outcome = coalesce("outcome", lit(LOADED))
    return validated.select(*table.columns, outcome.alias("outcome"), "copies")


def _resolve_duplicate_keys(validated: DataFrame, table: TableSpec) -> DataFrame:
    is_pending = col("outcome").isNull()
    duplicate_keys = _find_duplicate_keys(validated.where(is_pending), "_shared")
    if duplicate_keys.isEmpty():
        return validated
    flagged = skew_aware_join(
        validated, duplicate_keys, "_key", "left", unique_right=True
    )
    has_duplicate_key = is_pending & col("_shared").isNotNull()
    distinct_rows = materialize(
        flagged.where(has_duplicate_key)
        .groupBy(*table.columns, "_key")
        .agg(count("*").alias("copies"))
    )
    duplicates = distinct_rows.where(col("copies") > 1).withColumns(
        {"outcome": lit("repeated_row"), "copies": col("copies") - 1}
    )
    conflicts = _find_duplicate_keys(distinct_rows, "_conflict")
    deduplicated = skew_aware_join(
        distinct_rows, conflicts, "_key", "left", unique_right=True
    ).withColumns({"outcome": when(col("_conflict"), "key_conflict"), "copies": lit(1)})
    unaffected, duplicates, deduplicated = (
        df.select(*validated.columns)
        for df in (flagged.where(~has_duplicate_key), duplicates, deduplicated)
    )
    return unaffected.union(duplicates).union(deduplicated)


def _find_duplicate_keys(rows: DataFrame, flag_col: str) -> DataFrame:
    return materialize(
        rows.groupBy("_key").agg((count("*") > 1).alias(flag_col)).where(flag_col)
    )


def _validate_by_lookup(
    validated: DataFrame,
    column: str,
    keys: DataFrame,
    refuse_if_found: bool,
    outcome: str,
) -> DataFrame:
    lookup = keys.toDF(column).withColumn("_found", lit(True))
    is_rejected = col(column).isNotNull() & (
        col("_found").isNotNull() == refuse_if_found
    )
    return (
        skew_aware_join(validated, lookup, column, "left", unique_right=True)
        .withColumn("outcome", coalesce("outcome", when(is_rejected, outcome)))
        .drop("_found")
    )


def _primary_key_column(table: TableSpec) -> Column:
    """Return the primary key as a single column."""
    if not table.primary_key:
        raise ValueError(f"table {table.name} declares no primary key")
    first, *rest = table.primary_key
    return to_json(struct(first, *rest)) if rest else col(first)


def _any_null(columns: Sequence[str]) -> Column:
    return any_of(col(name).isNull() for name in columns)


def _exceeds_max_length(table: TableSpec) -> Column:
    return any_of(length(f.name) > f.max_length for f in table.fields if f.max_length)
