"""Rank the best-selling products from CSV exports and write the ranking as CSV."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    nullif,
    regexp_extract,
    substring_index,
    xxhash64,
)

from stowline.functions.cells import parse_cell
from stowline.schemas import wholesale
from stowline.schemas.spec import TableSpec
from stowline.session import run_concurrently
from stowline.sources.delimited import CsvFormat, read_written_csv, read_csv, write_csv
from stowline.sources.storage import find_matching_paths, require_source_outside_output

PRODUCTS_VIEW = "products"
ORDER_LINES_VIEW = "orders_details"


def write_top_products(
    spark: SparkSession,
    data_source: str,
    output_uri: str,
    limit: int = 10,
    multi_line: bool = False,
) -> DataFrame:
    """Rank the products in ``data_source`` by units sold and overwrite ``output_uri`` with them.

    Set ``multi_line`` if order-line fields may contain newlines; those files are then not split
    across tasks. Returns the ranking read back from the output.
    """
    require_source_outside_output(spark, data_source, output_uri)
    ranking_df = get_top_products(
        *register_exports(spark, data_source, multi_line), limit
    )
    write_csv(ranking_df, output_uri, mode="overwrite")
    return read_written_csv(spark, output_uri, ranking_df.schema)


def register_exports(
    spark: SparkSession, data_source: str, multi_line: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Read the product and order-line files and register them as temporary views."""
    product_files = _find_export_files(spark, data_source, wholesale.PRODUCTS)
    products_df, lines_df = run_concurrently(
        spark,
        partial(read_csv, spark, product_files, wholesale.PRODUCT_FILE_SCHEMA),
        partial(read_order_lines, spark, data_source, multi_line),
    )
    products_df.createOrReplaceTempView(PRODUCTS_VIEW)
    lines_df.createOrReplaceTempView(ORDER_LINES_VIEW)
    return products_df, lines_df


def read_order_lines(
    spark: SparkSession,
    data_source: str,
    multi_line: bool = False,
    source_file: str | None = None,
) -> DataFrame:
    """Read all order-line files. ``source_file`` names an optional column for the file URI."""
    files = _find_export_files(spark, data_source, wholesale.ORDER_DETAILS)
    csv_format = CsvFormat(multi_line=multi_line)
    return read_csv(
        spark, files, wholesale.ORDER_LINE_FILE_SCHEMA, csv_format, source_file
    )


def get_top_products(
    products_df: DataFrame, lines_df: DataFrame, limit: int
) -> DataFrame:
    """Return the products with the most units sold, breaking ties by ascending id and name.

    Order lines are aggregated before the join to avoid skew on best sellers. The result is the
    same as joining first and then aggregating, so a product listed twice counts twice.
    """
    units_df = lines_df.groupBy("productid").agg(
        F.sum(parse_cell(col("quantity"), wholesale.QUANTITY_TYPE)).alias("units")
    )
    listings_df = products_df.groupBy("productid", "productname").agg(
        count("*").alias("listings")
    )
    total_units = (col("units") * col("listings")).alias("total_units_sold")
    return (
        listings_df.join(units_df, "productid")
        .select("productid", "productname", total_units)
        .orderBy(desc("total_units_sold"), "productid", "productname")
        .limit(limit)
    )


def compute_order_file_distribution(
    spark: SparkSession, data_source: str, multi_line: bool = False
) -> DataFrame:
    """Return the line count, file count and range of shard numbers for each order.

    A file's URI is longer than its rows, so only the shard number and a URI hash are shuffled.
    """
    suffix = substring_index("file", ".csv.", -1)
    shard_number = nullif(regexp_extract(suffix, "^-?[0-9]+", 0), lit("")).try_cast(
        "int"
    )
    return (
        read_order_lines(spark, data_source, multi_line, source_file="file")
        .groupBy("orderid", shard_number.alias("shard"), xxhash64("file"))
        .agg(count("*").alias("lines"))
        .groupBy("orderid")
        .agg(
            F.sum("lines").alias("line_count"),
            count("*").alias("file_count"),
            F.min("shard").alias("first_shard"),
            F.max("shard").alias("last_shard"),
        )
    )


def _find_export_files(
    spark: SparkSession, data_source: str, table: TableSpec
) -> list[str]:
    if files := find_matching_paths(
        spark, data_source, wholesale.export_pattern(table)
    ):
        return files
    raise FileNotFoundError(f"{data_source} holds no export of {table.name}")
