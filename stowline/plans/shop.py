"""Reports on the clothing shop's customers, products and orders.

Unless a report states otherwise, string comparisons are exact, nulls never match, and rows are
not deduplicated.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    datediff,
    desc,
    desc_nulls_last,
    lit,
)

from stowline.functions.money import decimal_sum, mean
from stowline.operators.joins import skew_aware_join
from stowline.operators.ordering import with_global_row_number
from stowline.operators.rules import match_rules
from stowline.sources.tables import load_table

FEBRUARY_2024 = (date(2024, 2, 1), date(2024, 2, 29))


def customer_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city and state of every customer row, without personal identifiers."""
    return _load_customers(spark, data_dir).select("city", "state")


def customer_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct city and state pairs across all customers."""
    return customer_cities(spark, data_dir).distinct()


def customers_in_city(
    spark: SparkSession, data_dir: str, city: str = "Miami", state: str = "FL"
) -> DataFrame:
    """Return customers per matching rule: in ``city`` in any state, or in ``city``, ``state``."""
    in_city = col("city") == city
    return _get_customer_names_by_rule(
        spark, data_dir, city=in_city, city_and_state=in_city & (col("state") == state)
    )


def customers_by_state_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers per matching rule: NY or FL, non-null and not NY, or two NY cities."""
    state, city = col("state"), col("city")
    in_ny = state == "NY"
    return _get_customer_names_by_rule(
        spark,
        data_dir,
        ny_or_fl=in_ny | (state == "FL"),
        not_ny=~in_ny,
        ny_cities=in_ny & ((city == "New York") | (city == "Albany")),
    )


def customers_by_id_range(
    spark: SparkSession,
    data_dir: str,
    above: int = 500,
    between: tuple[int, int] = (200, 250),
) -> DataFrame:
    """Return customers per matching rule: ID above a threshold, or ID in an inclusive range."""
    customer_id = col("customerid")
    return _get_customer_names_by_rule(
        spark,
        data_dir,
        above=customer_id > above,
        between=customer_id.between(*between),
    )


def customers_by_name_prefix(
    spark: SparkSession, data_dir: str, prefix: str = "A"
) -> DataFrame:
    """Return customers whose last name starts with ``prefix``."""
    return _load_customers(spark, data_dir).where(col("lastname").startswith(prefix))


def customers_in_listed_cities(
    spark: SparkSession,
    data_dir: str,
    cities: Sequence[str] = ("New York", "Atlanta", "Chicago"),
) -> DataFrame:
    """Return customers whose city is in ``cities``."""
    return _load_customers(spark, data_dir).where(col("city").isin(*cities))


def customer_full_names(
    spark: SparkSession, data_dir: str, state: str = "NY"
) -> DataFrame:
    """Return the full name of each customer in ``state``; null if either name part is null."""
    full_name = concat("firstname", lit(" "), "lastname").alias("custname")
    return (
        _load_customers(spark, data_dir)
        .where(col("state") == state)
        .select("customerid", full_name)
    )


def products_without_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products whose size list is null. Products with an empty list are excluded."""
    return _load_products(spark, data_dir).where(col("sizes").isNull())


def products_with_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products whose size list is not null."""
    return _load_products(spark, data_dir).where(col("sizes").isNotNull())


def product_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every product with its category aliased as ``department``."""
    department = col("category").alias("department")
    return _load_products(spark, data_dir).select("productid", "name", department)


def category_average_price(
    spark: SparkSession, data_dir: str, category: str = "Womens"
) -> DataFrame:
    """Compute the average list price of the products in ``category``."""
    category_df = _load_products(spark, data_dir).where(col("category") == category)
    return category_df.agg(mean(col("listprice")).alias("avgprice"))


def category_product_count(
    spark: SparkSession, data_dir: str, category: str = "Accessories"
) -> DataFrame:
    """Count the products in ``category``. The output column is named after the category."""
    category_df = _load_products(spark, data_dir).where(col("category") == category)
    return category_df.agg(count("productid").alias(f"count{category.lower()}"))


def products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products per category and number the rows by category name, nulls first."""
    by_category = _load_products(spark, data_dir).groupBy("category")
    counts_df = by_category.agg(count("productid").alias("countbycategory"))
    return with_global_row_number(counts_df, ["category"], "sort_position")


def orders_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders with a row number by descending order date, nulls last."""
    order_by = [desc_nulls_last("orderdate"), desc("orderid")]
    return with_global_row_number(
        _load_orders(spark, data_dir), order_by, "sort_position"
    )


def february_order_total(
    spark: SparkSession, data_dir: str, days: tuple[date, date] = FEBRUARY_2024
) -> DataFrame:
    """Sum the subtotals of orders placed within the inclusive date range ``days``."""
    orders_df = _load_orders(spark, data_dir).where(col("orderdate").between(*days))
    return orders_df.agg(decimal_sum(col("subtotal")).alias("ordertotal"))


def delivery_wait_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average, maximum and minimum number of days from order to delivery."""
    return _load_orders(spark, data_dir).agg(
        avg(_delivery_wait_days()).alias("avgcustwait"),
        F.max(_delivery_wait_days()).alias("maxcustwait"),
        F.min(_delivery_wait_days()).alias("mincustwait"),
    )


def customer_orders_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that have a matching customer, with the customer's name."""
    return _join_customer_orders(spark, data_dir, "inner")


def customer_orders_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customers with their orders. A customer with no orders appears once."""
    return _join_customer_orders(spark, data_dir, "left")


def customer_orders_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders with the customer's name, which is null if no customer matches."""
    return _join_customer_orders(spark, data_dir, "right")


def customer_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize orders, spend and delivery time per customer ID, including those with no orders."""
    spend_df = (
        _load_orders(spark, data_dir)
        .groupBy("customerid")
        .agg(
            count("*").alias("order_count"),
            decimal_sum(col("subtotal")).alias("total_spent"),
            F.min("orderdate").alias("first_order"),
            F.max("orderdate").alias("last_order"),
            avg(_delivery_wait_days()).alias("avg_wait_days"),
        )
    )
    customer_ids_df = (
        _load_customers(spark, data_dir).select("customerid").dropna().distinct()
    )
    return customer_ids_df.join(spend_df, "customerid", "left").fillna(
        {"order_count": 0}
    )


def _join_customer_orders(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    customers_df = _load_customers(spark, data_dir).select(
        "customerid", "firstname", "lastname"
    )
    orders_df = _load_orders(spark, data_dir).select(
        "customerid", "orderid", "orderdate"
    )
    joined_df = skew_aware_join(customers_df, orders_df, "customerid", how)
    return joined_df.select("orderid", "firstname", "lastname", "orderdate")


def _get_customer_names_by_rule(
    spark: SparkSession, data_dir: str, **rules: Column
) -> DataFrame:
    matched_df = match_rules(_load_customers(spark, data_dir), rules)
    return matched_df.select("rule_name", "lastname", "firstname")


def _delivery_wait_days() -> Column:
    return datediff("deliverydate", "orderdate")


def _load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "shop_customers")


def _load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "shop_products")


def _load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "shop_orders")
