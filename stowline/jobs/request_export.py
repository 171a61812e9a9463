"""Export a typed table as batch-write requests for the key-value store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    create_map,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import DecimalType, IntegralType, NumericType, StructField

from stowline.functions.attributes import NUMBER_TAG, NUMBER_TYPE, TEXT_TAG
from stowline.functions.cells import column
from stowline.operators.items import STORE_NAME
from stowline.operators.ordering import with_global_row_number
from stowline.sources.stored_table import StoredTable

MAX_PUTS = 25


def export_requests(
    df: DataFrame,
    output_path: str,
    store_name: str = STORE_NAME,
    max_puts: int = MAX_PUTS,
) -> DataFrame:
    """Overwrite the table at ``output_path`` with a ``batch_id`` and JSON ``body`` per request.

    Each row becomes one item, and every request except the last contains ``max_puts`` items. Null
    values are omitted. Numbers are written without an exponent, and all other types as strings.
    """
    if max_puts < 1:
        raise ValueError("a request must hold at least one put")
    item = struct(*map(_to_attribute_value, df.schema)).alias("Item")
    puts_df = df.select(struct(struct(item).alias("PutRequest")).alias("put"))
    # Order by input position so that duplicate rows get distinct sort keys and cannot cause skew.
    indexed_df = puts_df.withColumn("order", monotonically_increasing_id())
    batch_id = call_function("div", col("place") - 1, lit(max_puts)) + 1
    body = to_json(
        create_map(lit(store_name), collect_list("put")), {"ignoreNullFields": True}
    )
    numbered_df = with_global_row_number(indexed_df, ["order"], "place")
    requests_df = numbered_df.groupBy(batch_id.alias("batch_id")).agg(
        body.alias("body")
    )
    return StoredTable(df.sparkSession, output_path).replace(requests_df)


def _to_attribute_value(field: StructField) -> Column:
    value = column(field.name)
    is_number = isinstance(field.dataType, NumericType)
    if is_number and not isinstance(field.dataType, IntegralType | DecimalType):
        value = value.cast(NUMBER_TYPE)
    tagged_value = struct(
        value.cast("string").alias(NUMBER_TAG if is_number else TEXT_TAG)
    )
    return when(value.isNotNull(), tagged_value).alias(field.name)
