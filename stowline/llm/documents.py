"""Input schema for the document operators: an integer ``doc_id`` and a ``text`` column.

Both are nullable, and duplicate ids and rows are allowed. Other columns are never read and may have
any name; an operator that adds a column overwrites an existing column of the same name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from stowline.operators.rowwise import repartition_if_small

# Join key that identifies a row after a shuffle. Rows share a key only if they have the same text.
KEY_COLUMNS = ["key_id", "key_text"]
KEY_SCHEMA = "key_id bigint, key_text bigint"


def doc_id() -> Column:
    """Return ``doc_id`` cast to a 64-bit integer."""
    return col("doc_id").cast("bigint").alias("doc_id")


def sanitize_text(col_name: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit(""))).alias(
        "text"
    )


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, repartitioning if needed to use the available cores."""
    return repartition_if_small(docs_df).select(doc_id(), sanitize_text())


def row_key() -> list[Column]:
    """Return the ``KEY_COLUMNS`` expressions. Including the id avoids skew from duplicate texts."""
    return [
        coalesce(doc_id(), lit(0)).alias("key_id"),
        xxhash64(sanitize_text(), isnull("doc_id")).alias("key_text"),
    ]


def to_keyed_rows(docs_df: DataFrame) -> DataFrame:
    """Select ``KEY_COLUMNS`` and nest the input in a ``row`` struct to avoid name collisions."""
    return docs_df.select(*row_key(), struct("*").alias("row"))
