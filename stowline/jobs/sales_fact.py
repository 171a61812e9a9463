"""Build a denormalized sales fact table from order lines, orders, products and customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct

from stowline.functions.clock import month_start
from stowline.functions.money import net_value
from stowline.jobs.loading import LoadResult, publish_load
from stowline.operators.conform import (
    RAW_COLUMN,
    REASON_COLUMN,
    conform_to_schema,
    is_valid_row,
)
from stowline.operators.joins import skew_aware_join
from stowline.schemas.spec import Field, TableSpec
from stowline.schemas.wholesale import DISCOUNT_TYPE, MONEY_TYPE, QUANTITY_TYPE
from stowline.sources.catalog import Database
from stowline.sources.tables import load_table

_NET_VALUE_TYPE = "decimal(38,4)"
_MONTH_COLUMN = "order_month"
_ORDER_LINES = TableSpec(
    "lines",
    (
        Field("orderid", "bigint"),
        Field("productid", "bigint"),
        Field("unitprice", MONEY_TYPE, required=True),
        Field("quantity", QUANTITY_TYPE, required=True),
        Field("discount", DISCOUNT_TYPE, required=True),
    ),
)
SALES = TableSpec(
    "sales",
    (
        *_ORDER_LINES.fields,
        Field("net_value", _NET_VALUE_TYPE),
        Field("order_date", "date"),
        Field(_MONTH_COLUMN, "date"),
        Field("customer_id"),
        Field("ship_country"),
        Field("categoryid", "bigint"),
        Field("productname"),
        Field("companyname"),
    ),
)


def build_sales(database: Database, data_dir: str) -> LoadResult:
    """Overwrite ``sales``, partitioned by month, and write invalid lines to ``sales_rejected``.

    The joins never drop or duplicate order lines. Each dimension is left-joined after being
    deduplicated on its join key, keeping the first row by the selected columns, nulls last.
    """

    def load_dimension(
        table: str, source_key: str, join_key: str, *columns: str
    ) -> DataFrame:
        sort_keys = [expr for name in columns for expr in (isnull(name), col(name))]
        grouped = load_table(database.spark, data_dir, table).groupBy(
            col(source_key).alias(join_key)
        )
        deduplicated_df = grouped.agg(F.min(struct(*sort_keys)).alias("best"))
        return deduplicated_df.select(join_key, *(f"best.{name}" for name in columns))

    def join_dimension(
        df: DataFrame, dimension_df: DataFrame, join_key: str
    ) -> DataFrame:
        return skew_aware_join(df, dimension_df, join_key, "left", unique_right=True)

    orders_df = load_dimension(
        "trade_orders",
        "order_id",
        "orderid",
        "order_date",
        "customer_id",
        "ship_country",
    )
    customers_df = load_dimension(
        "trade_customers", "customerid", "customer_id", "companyname"
    )
    products_df = load_dimension(
        "products", "productid", "productid", "categoryid", "productname"
    )
    lines_df = load_table(database.spark, data_dir, "order_details").select(
        *_ORDER_LINES.columns
    )
    orders_df = join_dimension(orders_df, customers_df, "customer_id")
    lines_df = join_dimension(lines_df, products_df, "productid")
    sales_df = conform_to_schema(
        join_dimension(lines_df, orders_df, "orderid"), _ORDER_LINES
    )
    net = net_value(col("unitprice"), col("quantity"), col("discount")).cast(
        _NET_VALUE_TYPE
    )
    sales_df = sales_df.withColumns(
        {"net_value": net, _MONTH_COLUMN: month_start(col("order_date"))}
    )
    rejected_fields = (
        Field(RAW_COLUMN, dict(sales_df.dtypes)[RAW_COLUMN]),
        Field(REASON_COLUMN),
        Field(_MONTH_COLUMN, "date"),
    )
    return publish_load(
        database, SALES, sales_df, is_valid_row(), rejected_fields, [_MONTH_COLUMN]
    )
