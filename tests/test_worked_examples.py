"""Tests that compare reports on small datasets against hand-calculated results.

All names are synthetic test data.
"""

from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stowline.plans import quality, reviews, shop, stored, wholesale
from tests.support import assert_same_rows, run_checks_concurrently

JAN_1 = date(2024, 1, 1)
JAN_31 = date(2024, 1, 31)
FEB_1 = date(2024, 2, 1)
FEB_29 = date(2024, 2, 29)
MAR_1 = date(2024, 3, 1)

TABLES = {
    "shop_customers": [
        "customerid firstname lastname state",
        (1, "Ann", "Ash", "NY"),
        (1, "Ann", "Ash", "NY"),
        (2, "Bo", "Box", "N.Y."),
        (None, "Cy", "Elm", "FL"),
    ],
    "shop_products": [
        "productid listprice category",
        (501, Decimal("10.00"), "Womens"),
        (502, Decimal("0.00"), "Womens"),
        (503, None, "Womens"),
        (504, Decimal("99.00"), "womens"),
        (505, None, None),
    ],
    "shop_orders": [
        "orderid customerid subtotal orderdate deliverydate",
        (10, 1, Decimal("20.50"), FEB_1, FEB_29),
        (11, 1, Decimal("-5.25"), FEB_29, None),
        (12, 9, Decimal("7.00"), MAR_1, FEB_29),
        (13, None, None, JAN_31, JAN_31),
    ],
    "products": [
        "productid productname categoryid",
        (1, "Tea", 5),
        (1, "Rye", None),
        (2, "Oats", 6),
    ],
    "trade_customers": ["customerid companyname", ("A", "Zed"), ("A", "Acme")],
    "trade_orders": [
        "order_id customer_id order_date required_date shipped_date ship_via freight ship_country",
        (7, "A", JAN_31, FEB_1, FEB_29, 1, Decimal("3.50"), "Peru"),
        (7, "A", JAN_31, FEB_1, FEB_29, 1, Decimal("3.50"), "Peru"),
        (8, "B", FEB_1, MAR_1, None, 1, Decimal("1.25"), "Peru"),
    ],
    "order_details": [
        "orderid productid unitprice quantity discount",
        (7, 1, "9.8", " 10 ", "0.05"),
        (7, 2, "14", "2.5", "0"),
        (8, 2, "14", "-1", "0"),
        (9, 3, "1.10", "007", "0"),
    ],
    "product_reviews": [
        "num review_id product_id star_rating helpful_votes verified_purchase"
        " review_date sentiment_grcry",
        (1, "r1", "P", "5", "3", "1 \t(Y)", "2/1/24", "positive"),
        (2, "r1", "P", "1", "9", "1 \t(Y)", "2/1/24", "negaitve"),
        (3, None, "P", "2", "x", "0 \t(N)", "2/29/24", "negaitve"),
        (4, None, "P", "five", "4", None, "2/30/24", "neutral"),
    ],
}

PAIRS = [(10, "Ann", "Ash", FEB_1), (11, "Ann", "Ash", FEB_29)] * 2
EXPECTED_RESULTS = {
    shop.category_average_price: [(5.0,)],
    shop.products_per_category: [(None, 1, 1), ("Womens", 3, 2), ("womens", 1, 3)],
    shop.february_order_total: [(Decimal("15.25"),)],
    shop.delivery_wait_stats: [(9.0, 28, -1)],
    shop.customer_orders_inner: PAIRS,
    shop.customer_orders_left: [
        *PAIRS,
        (None, "Bo", "Box", None),
        (None, "Cy", "Elm", None),
    ],
    shop.customer_orders_right: [
        *PAIRS,
        (12, None, None, MAR_1),
        (13, None, None, JAN_31),
    ],
    shop.customer_spend_summary: [
        (1, 2, Decimal("15.25"), FEB_1, FEB_29, 28.0),
        (2, 0, None, None, None, None),
    ],
    wholesale.monthly_category_net_sales: [
        (JAN_1, 5, 1, 10, Decimal("93.1")),
        (FEB_1, 6, 1, -1, Decimal("-14")),
        (None, None, 1, 7, Decimal("7.7")),
    ],
    wholesale.top_customers_by_net_sales: [
        ("A", "Acme", 1, Decimal("93.1")),
        ("B", None, 1, -14),
    ],
    wholesale.top_products_by_country: [("Peru", 1, 1, 10), ("Peru", 2, 2, -1)],
    wholesale.shipper_performance: [(1, 2, 1, 1, 29.0, 29, Decimal("4.75"))],
    stored.sales_fact_build: [
        (7, 1, Decimal("9.8"), 10, Decimal("0.05"), Decimal("93.1"))
        + (JAN_31, JAN_1, "A", "Peru", 5, "Tea", "Acme"),
        (8, 2, 14, -1, 0, -14, FEB_1, FEB_1, "B", "Peru", 6, "Oats", None),
        (9, 3, Decimal("1.1"), 7, 0, Decimal("7.7"), *[None] * 7),
    ],
    reviews.review_product_ratings: [("P", 3, 2, 3.5, 1, 7)],
    reviews.review_monthly_sentiment: [
        (None, FEB_1, 2, 1, 1, 0.5),
        (None, None, 1, 0, 0, None),
    ],
    quality.length_violations: [("shop_customers", "state", "N.Y.", 2, 4, 1)],
    quality.primary_key_violations: [
        ("shop_customers", "1", None, "duplicate_key", 2),
        ("shop_customers", None, None, "null_key", 1),
        ("products", "1", None, "duplicate_key", 2),
        ("trade_customers", "A", None, "duplicate_key", 2),
        ("trade_orders", "7", None, "duplicate_key", 2),
    ],
    quality.foreign_key_orphans: [
        ("shop_orders", "customerid", "9", 1),
        ("order_details", "productid", "3", 1),
        ("order_details", "orderid", "9", 1),
        ("trade_orders", "customer_id", "B", 1),
    ],
}


@pytest.fixture(scope="module")
def results(request, spark, sample_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    for name, (header, *rows) in TABLES.items():
        records = [dict(zip(header.split(), row, strict=True)) for row in rows]
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return run_checks_concurrently(
        request, "report", lambda report: report(spark, str(data_dir)).collect()
    )


@pytest.mark.parametrize("report", EXPECTED_RESULTS)
def test_report_matches_expected_results(results, report):
    assert_same_rows(results[report].result(), EXPECTED_RESULTS[report])
