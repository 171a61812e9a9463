"""Build the shop database and insert into its tables, enforcing key and length constraints."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stowline.jobs.loading import LoadResult, publish_load
from stowline.operators.conform import with_defaults
from stowline.operators.constraints import LOADED, enforce_constraints
from stowline.schemas import shop
from stowline.schemas.spec import Field, TableSpec
from stowline.session import run_concurrently
from stowline.sources.catalog import CatalogTable, Database
from stowline.sources.storage import materialize
from stowline.sources.stored_table import StoredTable

_VALIDATION_FIELDS = (Field("outcome"), Field("copies", "bigint"))


def build_shop_database(
    database: Database,
    customers_df: DataFrame,
    products_df: DataFrame,
    orders_df: DataFrame,
) -> DataFrame:
    """Load the three tables, writing rows that violate a constraint to ``<table>_rejected``.

    Returns the ``row_count`` per ``table_name`` and ``outcome``, computed from the written tables.
    """

    def load_customers_and_orders() -> tuple[LoadResult, LoadResult]:
        customer_result = _load_table(database, shop.CUSTOMERS, customers_df)
        parent_keys = {
            shop.CUSTOMERS.name: customer_result.loaded.select(
                *shop.CUSTOMERS.primary_key
            )
        }
        return customer_result, _load_table(
            database, shop.ORDERS, orders_df, parent_keys
        )

    customer_order_results, product_result = run_concurrently(
        database.spark,
        load_customers_and_orders,
        lambda: _load_table(database, shop.PRODUCTS, products_df),
    )
    results = zip(
        (shop.CUSTOMERS, shop.ORDERS, shop.PRODUCTS),
        (*customer_order_results, product_result),
        strict=True,
    )
    outcomes_df = reduce(
        DataFrame.union,
        (_get_load_outcomes(table, result) for table, result in results),
    )
    return outcomes_df.groupBy("table_name", "outcome").agg(
        F.sum("copies").alias("row_count")
    )


def create_order_table(
    database: Database, run_date: date | None = None
) -> CatalogTable:
    """Create the order table, with ``orderdate`` defaulting to ``run_date`` or the insert date."""
    if run_date is None:
        return database.create_table(shop.ORDERS)
    return database.create_table(
        shop.ORDERS.with_default("orderdate", f"DATE '{run_date}'")
    )


def insert_rows(
    target: StoredTable,
    table: TableSpec,
    df: DataFrame,
    parent_keys: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Append rows that satisfy the table's constraints and return the rest with their outcome.

    Rows whose key already exists are rejected, so the insert is idempotent.
    """
    existing_df = target.read() if target.exists() else None
    validated_df = materialize(
        enforce_constraints(with_defaults(df, table), table, parent_keys, existing_df)
    )
    target.append(validated_df.where(col("outcome") == LOADED).select(*table.columns))
    return validated_df.where(col("outcome") != LOADED)


def _load_table(
    database: Database,
    table: TableSpec,
    df: DataFrame,
    parent_keys: dict[str, DataFrame] | None = None,
) -> LoadResult:
    validated_df = enforce_constraints(with_defaults(df, table), table, parent_keys)
    is_valid = col("outcome") == LOADED
    return publish_load(
        database, table, validated_df, is_valid, table.fields + _VALIDATION_FIELDS
    )


def _get_load_outcomes(table: TableSpec, result: LoadResult) -> DataFrame:
    table_name = lit(table.name).alias("table_name")
    loaded_df = result.loaded.select(table_name, lit(LOADED), lit(1))
    return result.rejected.select(table_name, "outcome", "copies").union(loaded_df)
