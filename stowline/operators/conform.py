"""Cast and validate raw data against a table's types, length limits and required columns."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    expr,
    length,
    regexp_replace,
    str_to_map,
    struct,
    when,
)

from stowline.functions.cells import parse_cell
from stowline.schemas.spec import Field, TableSpec

REASON_COLUMN = "reason"
RAW_COLUMN = "raw"


def conform_to_schema(raw_df: DataFrame, table: TableSpec) -> DataFrame:
    """Cast the table's columns to their declared types and record each row's validation errors.

    Invalid data is not dropped or repaired and never fails the job; extra columns pass through.
    An invalid row gets its original values in ``raw``, and a ``reason`` such as
    "order_id:missing,city:too_long,quantity:malformed". Both are null for a valid row.
    """
    input_types = dict(raw_df.dtypes)
    typed = raw_df.withColumn(RAW_COLUMN, struct(*table.columns)).withColumns(
        {
            field.name: _cast_field(field)
            for field in table.fields
            if field.type != input_types[field.name]
        }
    )
    errors = (error for field in table.fields for error in _field_errors(field))
    validated = typed.withColumn(REASON_COLUMN, concat_ws(",", *errors))
    has_error = col(REASON_COLUMN) != ""
    return validated.withColumns(
        {name: when(has_error, col(name)) for name in (RAW_COLUMN, REASON_COLUMN)}
    )


def is_valid_row() -> Column:
    """Return whether a conformed row has no validation errors."""
    return col(REASON_COLUMN).isNull()


def invalid_column_names() -> Column:
    """Return a conformed row's invalid column names, comma-separated and in schema order."""
    return regexp_replace(REASON_COLUMN, ":[a-z_]+", "")


def count_validation_errors(conformed: DataFrame, *group_cols: str) -> DataFrame:
    """Return the ``row_count`` per group, ``column_name`` and error type (``fault``)."""
    errors = conformed.select(
        *group_cols, explode(str_to_map(REASON_COLUMN)).alias("column_name", "fault")
    )
    return errors.groupBy(*errors.columns).agg(count("*").alias("row_count"))


def with_defaults(df: DataFrame, table: TableSpec) -> DataFrame:
    """Project to the table's schema, using defaults for missing columns. Explicit nulls are kept."""
    return df.select(
        *(
            (
                col(field.name)
                if field.name in df.columns
                else expr(field.default or "NULL")
            )
            .cast(field.type)
            .alias(field.name)
            for field in table.fields
        )
    )


def _cast_field(field: Field) -> Column:
    text = col(field.name).cast("string")
    return text if field.type == "string" else parse_cell(text, field.type)


def _field_errors(field: Field) -> Iterator[Column]:
    value = col(field.name)
    raw = col(f"{RAW_COLUMN}.{field.name}")
    if field.required:
        yield when(raw.isNull(), f"{field.name}:missing")
    if field.max_length:
        yield when(length(value) > field.max_length, f"{field.name}:too_long")
    if field.type != "string":
        yield when(value.isNull() & raw.isNotNull(), f"{field.name}:malformed")
