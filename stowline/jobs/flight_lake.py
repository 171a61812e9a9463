"""Flight data lake: CSV ingestion, external table registration and queries."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, grouping, when, xxhash64

from stowline.schemas import flights
from stowline.schemas.spec import TableSpec
from stowline.sources.catalog import CatalogTable, Database, temporary_database
from stowline.sources.delimited import CsvFormat, read_csv
from stowline.sources.parquet import write_parquet
from stowline.sources.storage import (
    escape_glob,
    find_matching_paths,
    materialize,
    require_disjoint_paths,
    join_path,
)

YEAR = flights.YEAR.name
MONTH = flights.MONTH_PARTITION.name
FIRST_MONTHS = (1, 2, 3, 4)


def convert_to_lake(
    spark: SparkSession,
    csv_path: str,
    lake_path: str,
    replace_years: bool = False,
    multi_line: bool = True,
) -> DataFrame:
    """Load flight CSV files into the year-partitioned Parquet lake and return its control totals.

    By default, only rows missing from the lake are appended, including additional copies of an
    existing row. Late-arriving data is thus added to its partition and reruns are idempotent. With
    ``replace_years``, each year in the input overwrites its partition. A value that does not match
    its column type fails the job.
    """
    require_disjoint_paths(spark, csv_path, lake_path)
    csv_format = CsvFormat(multi_line=multi_line)
    df = read_csv(spark, csv_path, flights.FLIGHTS.schema, csv_format, strict=True)
    if replace_years:
        return compute_control_totals(
            write_parquet(df, lake_path, [YEAR], "overwrite_partitions")
        )
    if find_matching_paths(spark, lake_path, f"{YEAR}=.*"):
        df = _find_missing_rows(materialize(df), lake_path)
    return compute_control_totals(write_parquet(df, lake_path, [YEAR], "append"))


def compute_control_totals(lake_df: DataFrame) -> DataFrame:
    """Compute yearly totals that reveal missing rows, lost leading zeros or fields split at commas.

    Flights are pre-aggregated by flight number and by city in one hash aggregation, because taking
    the ``min`` of a string column directly would force a sort aggregation over all rows.
    """
    grouping_sets = [[YEAR, "flightnum"], [YEAR, "origincityname"]]
    subtotals_df = lake_df.groupingSets(
        grouping_sets, YEAR, "flightnum", "origincityname"
    ).agg(
        (grouping("flightnum") == 1).alias("is_city"),
        count("*").alias("rows"),
        count_if(col("arrdelay").isNull()).alias("missing"),
        F.sum("distance").alias("miles"),
    )

    def sum_city_subtotals(metric: str) -> Column:
        return F.sum(when(col("is_city"), col(metric)))

    return subtotals_df.groupBy(YEAR).agg(
        sum_city_subtotals("rows").alias("flight_count"),
        count("flightnum").alias("flight_numbers"),
        count("origincityname").alias("origin_cities"),
        F.min("flightnum").alias("first_flightnum"),
        sum_city_subtotals("missing").alias("missing_arrdelay"),
        sum_city_subtotals("miles").alias("total_distance"),
    )


def register_lake_table(database: Database, lake_path: str) -> CatalogTable:
    """Register an external table over the lake and discover its existing year partitions."""
    table = database.declare(flights.FLIGHTS, lake_path, partitioned_by=[YEAR])
    table.discover_partitions()
    return table


def top_origins(
    spark: SparkSession, lake_path: str, since: str = "2016", limit: int = 10
) -> DataFrame:
    """Return the top origins by departures from year ``since`` onward, compared as a string.

    Earlier partitions are pruned. The temporary database is dropped, leaving the files intact.
    """
    sort_order = desc("total_departures"), "origin"
    with temporary_database(spark, "flight_lake") as database:
        recent_df = (
            register_lake_table(database, lake_path).read().where(col(YEAR) >= since)
        )
        departures_df = recent_df.groupBy("origin").agg(
            count("*").alias("total_departures")
        )
        return materialize(departures_df.orderBy(*sort_order).limit(limit))


def refresh_lake_partitions(table: CatalogTable) -> DataFrame:
    """Discover new partitions and return ``rows_before`` and ``rows_after`` for each year."""

    def count_by_year(alias: str) -> DataFrame:
        return materialize(table.read().groupBy(YEAR).agg(count("*").alias(alias)))

    before_df = count_by_year("rows_before")
    table.discover_partitions()
    counts_df = before_df.unionByName(
        count_by_year("rows_after"), allowMissingColumns=True
    ).fillna(0)
    return counts_df.groupBy(YEAR).agg(
        *(F.sum(name).alias(name) for name in counts_df.columns[1:])
    )


def register_month_partitions(
    database: Database,
    table_name: str,
    csv_path: str,
    months: Iterable[int] = FIRST_MONTHS,
) -> CatalogTable:
    """Create an external table over ``mon=<month>`` CSV partitions, registering only ``months``."""
    spec = TableSpec(table_name, flights.CALENDAR.fields)
    table = database.declare(spec, csv_path, "csv", partitioned_by=[MONTH])
    table.register_partitions(
        MONTH, {m: join_path(csv_path, f"{MONTH}={m}") for m in months}
    )
    return table


def count_flights_per_day(table: CatalogTable) -> DataFrame:
    """Count flights per day in a table created by :func:`register_month_partitions`."""
    grouped_by_day = table.read().groupBy(
        MONTH, "year", "quarter", "month", "day_of_month"
    )
    return grouped_by_day.agg(count("*").alias("flight_count"))


def _find_missing_rows(batch_df: DataFrame, lake_path: str) -> DataFrame:
    """Return batch rows missing from the lake, comparing only matching years and row hashes."""
    lake_df = batch_df.sparkSession.read.schema(batch_df.schema).parquet(
        escape_glob(lake_path)
    )
    years = [year for (year,) in batch_df.select(YEAR).distinct().collect()]
    row_hash = xxhash64(*batch_df.columns).alias("_content")
    candidates_df = (
        lake_df.where(col(YEAR).isin(years) | col(YEAR).isNull())
        .select("*", row_hash)
        .join(batch_df.select(row_hash).distinct(), "_content", "left_semi")
    )
    return batch_df.exceptAll(candidates_df.select(*batch_df.columns))
