"""Check every report that has a SQL equivalent against DuckDB's result for that query."""

import pytest

from stowline.plans import (
    flights,
    flights_sql,
    privacy,
    privacy_sql,
    quality,
    quality_sql,
    reviews,
    reviews_sql,
    shop,
    shop_sql,
    store,
    store_sql,
    stored,
    stored_sql,
    streams,
    streams_sql,
    wholesale,
    wholesale_sql,
)
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    settings,
    run_checks_concurrently,
)

REPORTS = [
    (shop.customer_cities, shop_sql.CUSTOMER_CITIES),
    (shop.customer_locations, shop_sql.CUSTOMER_LOCATIONS),
    (shop.customers_in_city, shop_sql.CUSTOMERS_IN_CITY),
    (shop.customers_by_state_rules, shop_sql.CUSTOMERS_BY_STATE_RULES),
    (shop.customers_by_id_range, shop_sql.CUSTOMERS_BY_ID_RANGE),
    (shop.customers_by_name_prefix, shop_sql.CUSTOMERS_BY_NAME_PREFIX),
    (shop.customers_in_listed_cities, shop_sql.CUSTOMERS_IN_LISTED_CITIES),
    (shop.customer_full_names, shop_sql.CUSTOMER_FULL_NAMES),
    (shop.products_without_sizes, shop_sql.PRODUCTS_WITHOUT_SIZES),
    (shop.products_with_sizes, shop_sql.PRODUCTS_WITH_SIZES),
    (shop.product_departments, shop_sql.PRODUCT_DEPARTMENTS),
    (shop.category_average_price, shop_sql.CATEGORY_AVERAGE_PRICE),
    (shop.category_product_count, shop_sql.CATEGORY_PRODUCT_COUNT),
    (shop.products_per_category, shop_sql.PRODUCTS_PER_CATEGORY),
    (shop.orders_newest_first, shop_sql.ORDERS_NEWEST_FIRST),
    (shop.february_order_total, shop_sql.FEBRUARY_ORDER_TOTAL),
    (shop.delivery_wait_stats, shop_sql.DELIVERY_WAIT_STATS),
    (shop.customer_orders_inner, shop_sql.CUSTOMER_ORDERS_INNER),
    (shop.customer_orders_left, shop_sql.CUSTOMER_ORDERS_LEFT),
    (shop.customer_orders_right, shop_sql.CUSTOMER_ORDERS_RIGHT),
    (shop.customer_spend_summary, shop_sql.CUSTOMER_SPEND_SUMMARY),
    (stored.shop_database_build, stored_sql.SHOP_LOAD_OUTCOMES),
    (stored.sale_products_lifecycle, stored_sql.PRICE_LIST_AFTER_SALE),
    (stored.sale_tables_sql_session, stored_sql.SALE_TABLES_BY_STAGE),
    (stored.customer_add_primary_key, stored_sql.PRIMARY_KEY_STEPS),
    (stored.sales_fact_build, stored_sql.SALES_WITH_DETAILS),
    (stored.orders_clustered_by_date, stored_sql.FEBRUARY_ORDERS),
    (stored.customers_clustered_by_location, stored_sql.CUSTOMERS_AT_LOCATION),
    (stored.orders_partitioned_export, stored_sql.ORDER_TOTALS_BY_COUNTRY),
    (stored.order_details_typed_load, stored_sql.TYPED_ORDER_LINES),
    (stored.memory_usage_points, stored_sql.MEMORY_USAGE_POINTS),
    (wholesale.monthly_category_net_sales, wholesale_sql.MONTHLY_CATEGORY_NET_SALES),
    (wholesale.top_products_by_country, wholesale_sql.TOP_PRODUCTS_BY_COUNTRY),
    (wholesale.top_customers_by_net_sales, wholesale_sql.TOP_CUSTOMERS_BY_NET_SALES),
    (wholesale.shipper_performance, wholesale_sql.SHIPPER_PERFORMANCE),
    (wholesale.products_bought_together, wholesale_sql.PRODUCTS_BOUGHT_TOGETHER),
    (quality.not_null_violations, quality_sql.NOT_NULL_VIOLATIONS),
    (quality.length_violations, quality_sql.LENGTH_VIOLATIONS),
    (quality.order_line_faults, quality_sql.ORDER_LINE_ERRORS),
    (quality.primary_key_violations, quality_sql.PRIMARY_KEY_VIOLATIONS),
    (quality.foreign_key_orphans, quality_sql.FOREIGN_KEY_ORPHANS),
    (privacy.phone_detection_report, privacy_sql.PHONE_DETECTION_REPORT),
    (privacy.review_text_redaction, privacy_sql.REDACTED_REVIEW_TEXTS),
    (flights.carrier_monthly_punctuality, flights_sql.CARRIER_MONTHLY_PUNCTUALITY),
    (flights.busiest_routes_by_year, flights_sql.BUSIEST_ROUTES_BY_YEAR),
    (flights.airport_fewest_legs, flights_sql.AIRPORT_FEWEST_LEGS),
    (reviews.review_product_ratings, reviews_sql.REVIEW_PRODUCT_RATINGS),
    (reviews.review_monthly_sentiment, reviews_sql.REVIEW_MONTHLY_SENTIMENT),
    (store.store_load_and_update, store_sql.TYPED_ITEMS),
    (store.store_client_lookup, store_sql.ITEMS_OF_CLIENT),
    (store.store_attribute_decode, store_sql.DECODED_ATTRIBUTES),
    (store.store_attribute_profile, store_sql.ATTRIBUTE_PROFILE),
    (store.store_projection, store_sql.PROJECTED_ITEMS),
    (store.store_size_filter, store_sql.ITEMS_FROM_SIZE),
    (store.store_client_scan, store_sql.ATTRIBUTES_OF_CLIENT),
    (store.store_paged_scan, store_sql.PAGED_KEYS),
    (store.store_put_outcomes, store_sql.PUT_OUTCOMES),
    (store.store_refused_entries, store_sql.REJECTED_ENTRIES),
    (store.store_category_revenue, store_sql.CATEGORY_REVENUE),
    (streams.stream_record_ingest, streams_sql.DECODED_RECORDS),
    (streams.stream_key_order, streams_sql.POSITIONS_BY_KEY),
    (streams.stream_minute_throughput, streams_sql.MINUTE_THROUGHPUT),
    (streams.stream_retry_dedup, streams_sql.DEDUPLICATED_PUTS),
    (streams.stream_phone_redaction, streams_sql.REDACTED_RECORDS),
    (streams.stream_top_products, streams_sql.STREAMED_BEST_SELLERS),
    (streams.store_stream_upsert, streams_sql.ITEMS_WITH_LATEST_PUT),
    (streams.memory_minute_metric, streams_sql.MINUTE_METRIC),
    (streams.memory_alarm_stream, streams_sql.ALARM_STATES),
    (streams.memory_alarm_announcements, streams_sql.CLOSED_ALARM_STATES),
    (streams.memory_alarm_transitions, streams_sql.ALARM_TRANSITIONS),
    (streams.memory_reporting_gaps, streams_sql.REPORTING_GAPS),
    (streams.memory_late_sample_routing, streams_sql.TIMELY_MINUTE_METRIC),
    (streams.memory_hourly_percentiles_approx, streams_sql.HOURLY_PERCENTILES),
]

CONF_BY_DATASET = {"sample_dir": {}, "awkward_dir": LARGE_DATA_CONF, "empty_dir": {}}


@pytest.fixture(scope="module", params=CONF_BY_DATASET)
def comparisons(request, spark):
    data_dir = request.getfixturevalue(request.param)
    sql_by_report = dict(REPORTS)

    def check_report(report):
        assert_matches_sql(report(spark, data_dir), sql_by_report[report], data_dir)

    with settings(spark, CONF_BY_DATASET[request.param]):
        return run_checks_concurrently(request, "report", check_report)


@pytest.mark.parametrize("report", [report for report, _ in REPORTS])
def test_report_matches_reference_sql(comparisons, report):
    comparisons[report].result()
