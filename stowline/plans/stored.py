"""Reports that write a table and then query the persisted data.

Each writes to ``output``, or to an application-scoped scratch directory if none is given.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    explode,
    lit,
    map_values,
)

from stowline.functions.money import decimal_sum
from stowline.jobs.request_export import export_requests
from stowline.jobs.sale import (
    Campaign,
    iter_campaign_steps,
    build_price_list,
    run_campaign,
)
from stowline.jobs.sales_fact import build_sales
from stowline.jobs.shop_database import build_shop_database
from stowline.jobs.warehouse import load_raw_rows
from stowline.operators.conform import invalid_column_names
from stowline.operators.constraints import split_by_key_validity
from stowline.operators.items import read_entries
from stowline.operators.metrics import build_usage_datapoints
from stowline.plans.shop import FEBRUARY_2024
from stowline.schemas import shop, wholesale
from stowline.sources.catalog import Database, create_unique_scratch_database
from stowline.sources.parquet import cluster_by_range, rebalance_by_keys, write_parquet
from stowline.sources.storage import (
    require_source_outside_output,
    scratch_path,
    join_path,
)
from stowline.sources.stored_table import KeyViolation, StoredTable
from stowline.sources.tables import load_table, table_path

# The shop's markdown factors by category, and the two list prices that change afterwards.
SEASON_SALE = Campaign(
    "season-sale",
    factors={"Accessories": Decimal("0.70"), "Mens": Decimal("0.75")},
    list_prices={545: Decimal("29.95"), 549: Decimal("29.95")},
)


def shop_database_build(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Build the shop database and return row counts by source table and load outcome."""
    table_names = "shop_customers", "shop_products", "shop_orders"
    sources = (load_table(spark, data_dir, name) for name in table_names)
    outcomes = build_shop_database(
        database or create_unique_scratch_database(spark, "shop"), *sources
    )
    return outcomes.withColumn("table_name", concat(lit("shop_"), "table_name"))


def sale_products_lifecycle(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    campaign: Campaign = SEASON_SALE,
) -> DataFrame:
    """Write the shop's products, run a sale campaign on them and return the final price list."""
    products, sale_products = _prepare_sale_tables(spark, data_dir, output)
    run_campaign(campaign, products, sale_products)
    return build_price_list(products, sale_products)


def sale_tables_sql_session(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    campaign: Campaign = SEASON_SALE,
) -> DataFrame:
    """Run a sale campaign, querying the updated table by name in SQL after each write.

    ``Product`` and ``SaleProducts`` remain registered in the session.
    """
    products, sale_products = _prepare_sale_tables(spark, data_dir, output)
    products.register("Product")
    sale_products.register("SaleProducts")
    snapshots = []
    for stage in iter_campaign_steps(campaign, products, sale_products):
        table = "Product" if stage == "updated" else "SaleProducts"
        price_column = "listprice" if stage == "updated" else "saleprice"
        labels = f"'{stage}' AS stage, '{table}' AS table_name"
        snapshots.append(
            spark.sql(
                f"SELECT {labels}, productid, {price_column} AS price FROM {table}"
            )
        )
    return reduce(DataFrame.union, snapshots)


def customer_add_primary_key(
    spark: SparkSession,
    data_dir: str,
    table: str = "shop_customers",
    key: Sequence[str] = shop.CUSTOMERS.primary_key,
) -> DataFrame:
    """Add a primary key to a stored copy of a table and report the outcome of each step.

    Try to add the key, quarantine the rows that violate it, and retry. Then try to append all
    quarantined rows, then one row per non-null key, and finally repeat that deduplicated append.
    """
    target, quarantine = (
        StoredTable(spark, scratch_path(spark, name)) for name in (table, "aside")
    )
    target.replace(load_table(spark, data_dir, table))

    def add_key() -> None:
        target.add_primary_key(key)

    def quarantine_invalid_rows() -> int:
        valid_df, invalid_df = split_by_key_validity(target.read(), key)
        quarantined_df = quarantine.replace(invalid_df)
        target.replace(valid_df)
        return quarantined_df.count()

    def append_all() -> None:
        target.append(quarantine.read())

    def append_deduplicated() -> None:
        target.append(
            quarantine.read().dropna(subset=list(key)).dropDuplicates(list(key))
        )

    steps = (
        add_key,
        quarantine_invalid_rows,
        add_key,
        append_all,
        append_deduplicated,
        append_deduplicated,
    )
    report = []
    for step_number, step in enumerate(steps, 1):
        try:
            accepted, violation_count = True, step() or 0
        except KeyViolation as exc:
            accepted, violation_count = False, exc.rows.count()
        report.append(
            (
                step_number,
                accepted,
                violation_count,
                target.read().count(),
                bool(target.primary_key),
            )
        )
    schema = "step int, accepted boolean, offending_rows bigint, rows_after bigint, has_key boolean"
    return spark.createDataFrame(report, schema)


def sales_fact_build(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Build the ``sales`` fact table by joining order lines to orders, products and customers."""
    return build_sales(
        database or create_unique_scratch_database(spark, "sales"), data_dir
    ).loaded


def store_request_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table: str = "shop_products",
    key: str = "productid",
) -> DataFrame:
    """Export a table as batch-write requests and return the attributes in the request bodies."""
    source_df = load_table(spark, data_dir, table)
    entries = read_entries(
        export_requests(source_df, output or scratch_path(spark, "requests"))
    )
    key_column = (
        map_values(col("item")[key])[0].cast(source_df.schema[key].dataType).alias(key)
    )
    attributes = explode("item").alias("attribute", "tagged")
    return entries.select(key_column, "batch_id", attributes).select(
        key,
        "attribute",
        explode("tagged").alias("tag", "value"),
        col("batch_id").cast("string").alias("request_id"),
    )


def orders_clustered_by_date(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    days: tuple[date, date] = FEBRUARY_2024,
) -> DataFrame:
    """Write the orders clustered by date, in place of an index, and query a date range."""
    clustered_df = _write_clustered_copy(
        spark, data_dir, "shop_orders", ["orderdate"], output
    )
    return clustered_df.where(col("orderdate").between(*days))


def customers_clustered_by_location(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    city: str = "Miami",
    state: str = "FL",
) -> DataFrame:
    """Write the customers clustered by city and state, and query one location."""
    clustered_df = _write_clustered_copy(
        spark, data_dir, "shop_customers", ["city", "state"], output
    )
    return clustered_df.where((col("city") == city) & (col("state") == state))


def orders_partitioned_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    partition_keys: Sequence[str] = ("ship_country",),
) -> DataFrame:
    """Overwrite the wholesale orders export, read it back and return totals per partition."""
    output = output or scratch_path(spark, "export")
    require_source_outside_output(spark, table_path(data_dir, "trade_orders"), output)
    orders = load_table(spark, data_dir, "trade_orders")
    return (
        write_parquet(
            rebalance_by_keys(orders, partition_keys),
            output,
            partition_keys,
            mode="overwrite",
        )
        .groupBy(*partition_keys)
        .agg(
            count("*").alias("row_count"),
            count_distinct("order_id").alias("distinct_orders"),
            decimal_sum(col("freight")).alias("total_freight"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def order_details_typed_load(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Load raw order lines into a typed table and return both accepted and quarantined rows."""
    lines = load_table(spark, data_dir, "order_details")
    table = wholesale.ORDER_DETAILS.spelled_as(lines.columns)
    result = load_raw_rows(
        database or create_unique_scratch_database(spark, "order_lines"), table, lines
    )
    accepted_df = result.loaded.withColumns(
        {"accepted": lit(True), "bad_columns": lit("")}
    )
    return accepted_df.union(
        result.rejected.select(
            *result.loaded.columns, lit(False), invalid_column_names()
        )
    )


def memory_usage_points(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return metric datapoints for valid memory samples and quarantine the invalid samples."""
    datapoints, invalid_df = build_usage_datapoints(
        load_table(spark, data_dir, "memory_samples")
    )
    StoredTable(spark, output or scratch_path(spark, "invalid_samples")).replace(
        invalid_df
    )
    return datapoints


def _prepare_sale_tables(
    spark: SparkSession, data_dir: str, output: str | None
) -> tuple[StoredTable, StoredTable]:
    output = output or scratch_path(spark, "sale")
    products = StoredTable(
        spark, join_path(output, "products"), shop.PRODUCTS.primary_key
    )
    if not products.exists():
        products.replace(load_table(spark, data_dir, "shop_products"))
    return products, StoredTable(spark, join_path(output, "sale_products"))


def _write_clustered_copy(
    spark: SparkSession,
    data_dir: str,
    table: str,
    columns: Sequence[str],
    output: str | None,
) -> DataFrame:
    target = StoredTable(spark, output or scratch_path(spark, table))
    return target.replace(cluster_by_range(load_table(spark, data_dir, table), columns))
