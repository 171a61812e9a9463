"""Data quality audits that validate the raw tables against their table specs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, get, lit

from stowline.operators import constraints
from stowline.operators.conform import conform_to_schema, count_validation_errors
from stowline.schemas import shop, wholesale
from stowline.schemas.spec import TableSpec
from stowline.sources.tables import load_table

# One mapping per database, from raw table name to the spec it is validated against.
_DATABASES = (
    {
        "shop_customers": shop.CUSTOMERS,
        "shop_products": shop.PRODUCTS,
        "shop_orders": shop.ORDERS,
    },
    {
        "products": wholesale.PRODUCTS,
        "order_details": wholesale.ORDER_DETAILS,
        "trade_customers": wholesale.CUSTOMERS,
        "trade_orders": wholesale.ORDERS,
    },
)

_TABLES_WITHOUT_ENFORCED_KEY = (
    "products",
    "order_details",
    "trade_customers",
    "trade_orders",
    "shop_customers",
)
_TABLES_WITH_FREE_TEXT = ("shop_customers", "products", "trade_customers")
_TABLES_WITH_FOREIGN_KEYS = ("shop_orders", "order_details", "trade_orders")


def not_null_violations(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = _TABLES_WITHOUT_ENFORCED_KEY,
) -> DataFrame:
    """Return the null count of every required column, including columns that pass the check."""
    return _audit_tables(spark, data_dir, tables, constraints.null_counts)


def length_violations(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = _TABLES_WITH_FREE_TEXT
) -> DataFrame:
    """Return the distinct values that exceed their column's maximum length, untruncated."""
    return _audit_tables(spark, data_dir, tables, constraints.overlong_values)


def primary_key_violations(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = _TABLES_WITHOUT_ENFORCED_KEY,
) -> DataFrame:
    """Return the null and duplicate key values that would violate a primary key constraint."""

    def check_primary_key(df: DataFrame, table_spec: TableSpec) -> DataFrame:
        key_parts = array(
            *(col(name).cast("string") for name in table_spec.primary_key)
        )
        return constraints.find_key_violations(df, table_spec.primary_key).select(
            get(key_parts, 0).alias("key_1"),
            get(key_parts, 1).alias("key_2"),
            "violation",
            "row_count",
        )

    return _audit_tables(spark, data_dir, tables, check_primary_key)


def foreign_key_orphans(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = _TABLES_WITH_FOREIGN_KEYS,
) -> DataFrame:
    """Return the foreign key values that have no matching row in the parent table."""
    orphan_dfs = []
    for name in tables:
        child_df, child_spec = _load_table_with_spec(spark, data_dir, name)
        raw_names = {
            spec.name: raw_name
            for raw_name, spec in _find_database_for_table(name).items()
        }
        for foreign_key in child_spec.foreign_keys:
            parent_df, parent_spec = _load_table_with_spec(
                spark, data_dir, raw_names[foreign_key.parent]
            )
            orphan_dfs.append(
                constraints.find_orphan_keys(
                    child_df, foreign_key.column, parent_df, *parent_spec.primary_key
                ).select(
                    lit(name).alias("table_name"),
                    lit(foreign_key.column).alias("column_name"),
                    col("missing_key").cast("string"),
                    "row_count",
                )
            )
    return reduce(DataFrame.union, orphan_dfs)


def order_line_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing and malformed order line values a load would reject, by file and column."""
    return count_validation_errors(
        conform_to_schema(*_load_table_with_spec(spark, data_dir, "order_details")),
        "shard",
    )


def _audit_tables(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    check: Callable[[DataFrame, TableSpec], DataFrame],
) -> DataFrame:
    result_dfs = (
        check(*_load_table_with_spec(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in tables
    )
    return reduce(DataFrame.union, result_dfs)


def _load_table_with_spec(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[DataFrame, TableSpec]:
    table_spec = _find_database_for_table(name)[name]
    df = load_table(spark, data_dir, name)
    return df, table_spec.spelled_as(df.columns)


def _find_database_for_table(name: str) -> dict[str, TableSpec]:
    for database in _DATABASES:
        if name in database:
            return database
    raise ValueError(f"table {name!r} has no declaration")
