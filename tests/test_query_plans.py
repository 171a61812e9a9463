"""Tests for the query plan properties that let reports scale to very large tables."""

import pytest

from stowline.plans import flights, shop, store, wholesale
from stowline.sources import storage, stored_table
from stowline.sources.sizing import estimate_size_bytes
from stowline.sources.stored_table import StoredTable
from stowline.streaming.state import HOUR_COLUMN
from tests.support import (
    make_df,
    physical_plan,
    collect_sorted_rows,
    count_scanned_rows,
)

pytestmark = pytest.mark.usefixtures("large_table_plans")


@pytest.mark.parametrize(
    ("report", "pushed_down"),
    [
        (shop.customers_in_city, "EqualTo(city,Miami)"),
        (shop.customers_by_id_range, "GreaterThan(customerid,500)"),
        (shop.customers_by_name_prefix, "StringStartsWith(lastname,A)"),
        (shop.customers_in_listed_cities, "In(city"),
        (shop.products_without_sizes, "IsNull(sizes)"),
        (shop.february_order_total, "LessThanOrEqual(orderdate,2024-02-29)"),
        (shop.delivery_wait_stats, "struct<orderdate:date,deliverydate:date>"),
        (
            flights.busiest_routes_by_year,
            "struct<origin:string,dest:string,year:string>",
        ),
    ],
)
def test_filters_and_projections_are_pushed_down(
    spark, sample_dir, report, pushed_down
):
    assert pushed_down in physical_plan(report(spark, sample_dir))


@pytest.mark.parametrize(
    ("report", "scans", "shuffles"),
    [
        (shop.customers_by_state_rules, 1, 0),
        (shop.customer_spend_summary, 2, 2),
        (flights.carrier_monthly_punctuality, 1, 1),
        (store.store_size_filter, 1, 1),
        (wholesale.top_customers_by_net_sales, 3, 4),
    ],
)
def test_plan_has_expected_scan_and_shuffle_counts(
    spark, sample_dir, report, scans, shuffles
):
    plan = physical_plan(report(spark, sample_dir))
    assert (plan.count(") Scan parquet"), plan.count(") Exchange")) == (scans, shuffles)


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir):
    plan = physical_plan(flights.busiest_routes_by_year(spark, sample_dir))
    assert "row_number(), 10, Partial" in plan


def test_request_json_is_parsed_once(spark, sample_dir):
    assert (
        physical_plan(store.store_projection(spark, sample_dir)).count("from_json(")
        == 1
    )


def test_state_lookup_cost_stays_bounded_as_history_grows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "FOLDERS_PER_MERGE", 3)
    monkeypatch.setattr(
        storage, "list_names", lambda *_: pytest.fail("a folder was listed")
    )
    state_table = StoredTable(spark, tmp_path, [HOUR_COLUMN, "id"], divided=True)
    input_bytes_by_hour = {}
    for hour in range(1, 31):
        batch_df = spark.range(5000, numPartitions=1).selectExpr(
            f"{hour}L AS {HOUR_COLUMN}", "id"
        )
        state_table.append(batch_df, f"batch-{hour}")
        if hour in (3, 30):
            result_df = state_table.lookup(
                make_df(spark, f"{HOUR_COLUMN} long, id long", [(2, 7), (99, 7)])
            )
            assert (
                collect_sorted_rows(result_df) == [(2, 7)]
                and count_scanned_rows(result_df) == 5000
            )
            input_bytes_by_hour[hour] = estimate_size_bytes(
                spark.read.parquet(*result_df.inputFiles())
            )
    assert input_bytes_by_hour[30] <= 1.5 * input_bytes_by_hour[3]


def test_point_lookup_reads_only_matching_parquet_pages(spark, tmp_path):
    table = StoredTable(spark, tmp_path, ["digest"])
    table.replace(
        spark.range(600_000, numPartitions=1).selectExpr(
            "format_string('%09d', id) AS digest"
        )
    )
    lookup_keys = [("000000005",), ("000599990",)]
    result_df = table.lookup(make_df(spark, "digest string", lookup_keys))
    assert (
        collect_sorted_rows(result_df) == lookup_keys
        and count_scanned_rows(result_df) <= 60_000
    )
