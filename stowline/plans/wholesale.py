"""Sales reports over the wholesale order lines, order headers and catalogue.

Headers and products may contain duplicates. Both are deduplicated by id before joining to the
order lines, so join fan-out cannot inflate sales. Numeric columns are parsed after those joins,
so skew detection reads only the join keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, datediff, desc

from stowline.functions.cells import parse_cell
from stowline.functions.clock import month_start
from stowline.functions.money import decimal_sum, net_value
from stowline.operators.baskets import find_frequent_pairs
from stowline.operators.joins import skew_aware_join
from stowline.operators.ordering import top_n_per_group
from stowline.operators.rowwise import with_columns_evaluated_once
from stowline.schemas.wholesale import DISCOUNT_TYPE, MONEY_TYPE, QUANTITY_TYPE
from stowline.sources.tables import load_table


def monthly_category_net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line count, units and net sales by order month and product category.

    Lines with no matching order or product are grouped under null, so totals cover all sales.
    """
    categories = (
        load_table(spark, data_dir, "products")
        .groupBy("productid")
        .agg(F.min("categoryid").alias("categoryid"))
    )
    order_months = _aggregate_per_order(
        spark, data_dir, month_start(F.min("order_date")).alias("order_month")
    )
    lines = _load_order_lines(spark, data_dir)
    lines = skew_aware_join(lines, categories, "productid", "left", unique_right=True)
    lines = skew_aware_join(
        lines.drop("productid"), order_months, "orderid", "left", unique_right=True
    )
    return (
        _compute_line_totals(lines)
        .groupBy("order_month", "categoryid")
        .agg(
            count("*").alias("line_count"),
            F.sum("units").alias("units"),
            decimal_sum(col("net"), scale=4).alias("net_sales"),
        )
    )


def top_products_by_country(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the top ``limit`` products by units sold for each shipping country."""
    order_countries = _aggregate_per_order(
        spark, data_dir, F.min("ship_country").alias("ship_country")
    ).dropna()
    lines = (
        _load_order_lines(spark, data_dir)
        .select("orderid", "productid", "quantity")
        .dropna()
    )
    totals = (
        skew_aware_join(lines, order_countries, "orderid", unique_right=True)
        .groupBy("ship_country", "productid")
        .agg(F.sum(_parse_quantity()).alias("total_units_sold"))
        .dropna(subset="total_units_sold")
    )
    order_by = [desc("total_units_sold"), "productid"]
    ranked_df = top_n_per_group(totals, ["ship_country"], order_by, limit, "sales_rank")
    return ranked_df.select(
        "ship_country", "sales_rank", "productid", "total_units_sold"
    )


def top_customers_by_net_sales(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the top ``limit`` customers by net sales, with company name and order count."""
    order_customers = _aggregate_per_order(
        spark, data_dir, F.min("customer_id").alias("customer_id")
    ).dropna()
    customer_names = (
        load_table(spark, data_dir, "trade_customers")
        .groupBy(col("customerid").alias("customer_id"))
        .agg(F.min("companyname").alias("companyname"))
    )
    order_totals = (
        _compute_line_totals(_load_order_lines(spark, data_dir))
        .groupBy("orderid")
        .agg(F.sum("net").alias("net"))
    )
    return (
        order_totals.join(order_customers, "orderid")
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_count"),
            decimal_sum(col("net"), 4).alias("net_sales"),
        )
        .join(customer_names, "customer_id", "left")
        .select("customer_id", "companyname", "order_count", "net_sales")
        .orderBy(desc("net_sales"), "customer_id")
        .limit(limit)
    )


def shipper_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate days to ship, late shipments and freight by shipper, ignoring duplicate rows."""
    days_to_ship = datediff("shipped_date", "order_date")
    return (
        load_table(spark, data_dir, "trade_orders")
        .distinct()
        .groupBy("ship_via")
        .agg(
            count("*").alias("order_count"),
            count_if(col("shipped_date").isNull()).alias("unshipped"),
            count_if(col("shipped_date") > col("required_date")).alias("shipped_late"),
            avg(days_to_ship).alias("avg_days_to_ship"),
            F.max(days_to_ship).alias("max_days_to_ship"),
            decimal_sum(col("freight")).alias("total_freight"),
        )
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, min_orders: int = 2
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders, with exact counts."""
    pairs = find_frequent_pairs(
        _load_order_lines(spark, data_dir), "orderid", "productid", min_orders
    )
    return pairs.toDF("product_a", "product_b", "orders_both", "orders_a", "orders_b")


def _aggregate_per_order(
    spark: SparkSession, data_dir: str, aggregate: Column
) -> DataFrame:
    headers = load_table(spark, data_dir, "trade_orders")
    return headers.groupBy(col("order_id").alias("orderid")).agg(aggregate)


def _load_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "order_details").drop("shard")


def _compute_line_totals(lines: DataFrame) -> DataFrame:
    """Add ``units`` and ``net``, dropping lines with an invalid quantity, price or discount."""
    valid_df = with_columns_evaluated_once(
        lines,
        units=_parse_quantity(),
        price=parse_cell(col("unitprice"), MONEY_TYPE),
        rebate=parse_cell(col("discount"), DISCOUNT_TYPE),
    ).dropna(subset=["units", "price", "rebate"])
    return valid_df.withColumn(
        "net", net_value(col("price"), col("units"), col("rebate"))
    )


def _parse_quantity() -> Column:
    return parse_cell(col("quantity"), QUANTITY_TYPE)
