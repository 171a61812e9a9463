"""Tests for Parquet layouts and the flight lake's external tables."""

from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from stowline.jobs import flight_lake
from stowline.operators.conform import with_defaults
from stowline.plans import stored
from stowline.schemas.flights import FLIGHTS
from stowline.sources.delimited import write_csv
from stowline.sources.parquet import cluster_by_range, rebalance_by_keys, write_parquet
from stowline.sources.tables import load_table
from tests.support import (
    get_compression_codecs,
    make_df,
    largest_partition_share,
    list_parquet_files,
    collect_sorted_rows,
    read_table_rows,
    write_file,
)


@pytest.mark.parametrize(
    ("report", "table", "columns"),
    [
        (stored.orders_clustered_by_date, "shop_orders", ["orderdate"]),
        (stored.customers_clustered_by_location, "shop_customers", ["city", "state"]),
    ],
)
def test_clustered_files_contain_all_rows_and_overlap_only_at_boundaries(
    spark, sample_dir, tmp_path, large_table_plans, report, table, columns
):
    report(spark, sample_dir, str(tmp_path))
    rows_per_file = [
        collect_sorted_rows(
            row.values() for row in pq.read_table(file, columns=columns).to_pylist()
        )
        for file in list_parquet_files(tmp_path)
    ]
    expected = collect_sorted_rows(read_table_rows(sample_dir, table, *columns))
    assert (
        len(rows_per_file) == 8
        and [row for rows in rows_per_file for row in rows] == expected
    )
    assert all(
        prev_rows[0] != next_rows[-1]
        for prev_rows, next_rows in pairwise(rows_per_file)
    )


def test_clustering_splits_hot_key_across_partitions(spark, large_table_plans):
    city = when(col("id") % 2 == 0, 5000).otherwise(col("id")).alias("city")
    df = spark.range(0, 20_000, numPartitions=32).select(city)
    assert largest_partition_share(cluster_by_range(df, ["city"])) < 0.2


def test_rebalanced_write_creates_one_file_per_partition(spark, tmp_path):
    df = spark.range(0, 400, numPartitions=4).withColumn("day", col("id") % 40)
    write_parquet(rebalance_by_keys(df, ["day"]), str(tmp_path / "out"), ["day"])
    assert len(list_parquet_files(tmp_path)) == 40


def test_rerun_overwrites_export(spark, awkward_dir, tmp_path):
    stored.orders_partitioned_export(spark, awkward_dir, str(tmp_path), ["ship_via"])
    assert (tmp_path / "ship_via=1").is_dir()
    totals_df = stored.orders_partitioned_export(spark, awkward_dir, str(tmp_path), [])
    assert totals_df.first().row_count == len(
        read_table_rows(awkward_dir, "trade_orders", "order_id")
    )
    assert not any(path.is_dir() for path in tmp_path.iterdir())
    assert get_compression_codecs(tmp_path) == {"SNAPPY"}


def test_lake_schema_matches_flights_table(spark, sample_dir):
    actual_dtypes = spark.read.parquet(f"{sample_dir}/flights.parquet").dtypes
    assert actual_dtypes == [(field.name, field.type) for field in FLIGHTS.fields]


@pytest.mark.parametrize("replace_years", [False, True])
def test_year_conversion_is_idempotent(spark, awkward_dir, tmp_path, replace_years):
    flights_df = load_table(spark, awkward_dir, "flights")
    lake_path = str(tmp_path / "lake")
    write_csv(flights_df, str(tmp_path / "all"))
    write_csv(flights_df.where(col("year") == "2016"), str(tmp_path / "again"))
    flight_lake.convert_to_lake(spark, str(tmp_path / "all"), lake_path)
    flight_lake.convert_to_lake(
        spark, str(tmp_path / "again"), lake_path, replace_years
    )

    expected = [
        tuple(None if value == "" else value for value in row)
        for row in read_table_rows(awkward_dir, "flights", *FLIGHTS.columns)
    ]
    assert collect_sorted_rows(
        spark.read.schema(FLIGHTS.schema).parquet(lake_path)
    ) == collect_sorted_rows(expected)
    assert get_compression_codecs(tmp_path / "lake") == {"SNAPPY"}


def make_flights_df(spark, *rows):
    schema = "year string, flightnum string, origincityname string, arrdelay int, distance int"
    return with_defaults(make_df(spark, schema, rows), FLIGHTS)


def test_late_data_is_added_to_year_partition_and_control_totals(spark, tmp_path):
    duplicate_row = ("2016", "007", "Reno, NV", None, 100)
    lake_path = str(tmp_path / "lake")
    write_csv(
        make_flights_df(
            spark, duplicate_row, duplicate_row, ("16", None, None, 5, None)
        ),
        str(tmp_path / "first"),
    )
    write_csv(
        make_flights_df(spark, ("2016", "7", "Reno, NV", -3, 50)),
        str(tmp_path / "late"),
    )
    for input_dir in ("first", "late", "late"):
        totals_df = flight_lake.convert_to_lake(
            spark, str(tmp_path / input_dir), lake_path
        )
    assert collect_sorted_rows(totals_df) == [
        ("16", 1, 0, 0, None, 0, None),
        ("2016", 3, 2, 1, "007", 2, 250),
    ]


def test_refresh_reports_yearly_row_counts_before_and_after(spark, database, tmp_path):
    old_row, new_row = ((year, None, None, None, None) for year in ("2015", "2016"))
    write_parquet(
        make_flights_df(spark, old_row, old_row), str(tmp_path / "lake"), ["year"]
    )
    table = flight_lake.register_lake_table(database, str(tmp_path / "lake"))
    write_parquet(
        make_flights_df(spark, new_row), str(tmp_path / "lake"), ["year"], "append"
    )
    assert collect_sorted_rows(flight_lake.refresh_lake_partitions(table)) == [
        ("2015", 2, 2),
        ("2016", 0, 1),
    ]


def test_top_origins_prunes_earlier_years_and_preserves_files(spark, tmp_path):
    flights_df = spark.sql(
        "VALUES ('AAA', '2016'), ('AAA', '999'), ('BBB', '2017'), ('BBB', '16')"
    )
    write_parquet(flights_df.toDF("origin", "year"), str(tmp_path / "lake"), ["year"])
    # Deliberately corrupt file: the job fails unless this partition is pruned.
    write_file(tmp_path / "lake" / "year=2015" / "part-0.parquet", "not Parquet")
    files_before = list_parquet_files(tmp_path)
    databases_before = collect_sorted_rows(spark.sql("SHOW DATABASES"))

    ranking_df = flight_lake.top_origins(spark, str(tmp_path / "lake"))

    assert [tuple(row) for row in ranking_df.collect()] == [("AAA", 2), ("BBB", 1)]
    assert list_parquet_files(tmp_path) == files_before
    assert collect_sorted_rows(spark.sql("SHOW DATABASES")) == databases_before


def test_only_registered_month_partitions_are_visible(database, tmp_path):
    for month in range(1, 4):
        write_file(
            tmp_path / f"mon={month}" / "part.csv",
            f'2016,1,{month},9,4,"a, b"\n' * month,
        )

    table = flight_lake.register_month_partitions(
        database, "calendar", str(tmp_path), [1, 3]
    )
    expected = [(1, 2016, 1, 1, 9, 1), (3, 2016, 1, 3, 9, 3)]
    assert collect_sorted_rows(flight_lake.count_flights_per_day(table)) == expected

    table = flight_lake.register_month_partitions(
        database, "calendar", str(tmp_path), [2, 3]
    )
    assert table.read().count() == 6
