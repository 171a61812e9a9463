"""CLI command registry, and adapters for jobs that take non-primitive arguments."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stowline.cli.options import Condition
from stowline.functions.attributes import compare_attribute, project_attributes
from stowline.jobs import flight_lake, warehouse
from stowline.jobs.item_store import ItemStore, read_request_files
from stowline.jobs.redact_files import redact_files
from stowline.jobs.request_export import MAX_PUTS, export_requests
from stowline.jobs.review_import import import_reviews
from stowline.jobs.top_products import write_top_products
from stowline.models.phone_detector import PhoneDetector, build_annotated_examples
from stowline.operators import items
from stowline.plans.index import REPORTS
from stowline.plans.stored import sales_fact_build, shop_database_build
from stowline.schemas.feeds import (
    MEMORY_SAMPLES_SCHEMA,
    RECORDS_SCHEMA,
    WRITE_REQUESTS_SCHEMA,
)
from stowline.sources.catalog import Database
from stowline.sources.parquet import cluster_by_range
from stowline.sources.stored_table import (
    KeyViolation,
    StoredTable,
    register_stored_tables,
)
from stowline.sources.tables import load_table, register_tables
from stowline.streaming import deliveries, memory, records


@dataclass(frozen=True)
class Command:
    """A CLI job. Its first argument is the session, or a stream with the ``feed`` schema if set."""

    summary: str
    job: Callable[..., DataFrame]
    feed: str | None = None

    @property
    def parameters(self) -> dict[str, inspect.Parameter]:
        """The job's parameters after the first, which are exposed as CLI options."""
        return dict(list(inspect.signature(self.job).parameters.items())[1:])


def report(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a report over a directory of Parquet tables."""
    return REPORTS[name](spark, data_dir)


def run_sql(spark: SparkSession, query: str, data_dir: str) -> DataFrame:
    """Register a directory's tables by name, including stored tables, and run a SQL query."""
    register_tables(spark, data_dir)
    register_stored_tables(spark, data_dir)
    return spark.sql(query)


def read_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the current snapshot of a stored table maintained by a job."""
    return StoredTable(spark, table_path).read()


def cluster_table(
    spark: SparkSession, table_path: str, cluster_by: Sequence[str]
) -> DataFrame:
    """Compact a stored table into one directory, clustered for lookups without an index.

    Concurrent writes to the table are not safe. Returns the superseded directories.
    """
    table = StoredTable(spark, table_path)
    table.replace(cluster_by_range(table.read(), cluster_by))
    superseded_paths = [(path,) for path in table.superseded_folders()]
    return spark.createDataFrame(superseded_paths, "superseded_folder string")


def add_primary_key(
    spark: SparkSession, table_path: str, key: Sequence[str]
) -> DataFrame:
    """Add a primary key that is enforced on later writes. Fails if existing rows violate it."""
    table = StoredTable(spark, table_path)
    try:
        table.add_primary_key(key)
    except KeyViolation as violation:
        violation.rows.show()
        raise
    return table.read()


def train_detector(
    spark: SparkSession, notes_path: str, detector_file: str
) -> DataFrame:
    """Train a phone number detector on annotated notes, save it and return its weights."""
    detector = PhoneDetector.fit(
        build_annotated_examples(spark.read.parquet(notes_path), "body", "phone_spans")
    )
    with open(detector_file, "x", encoding="utf-8") as file:
        file.write(detector.to_json())
    return spark.createDataFrame(
        list(detector.weights.items()), "feature string, log_odds double"
    )


def build_sales(
    spark: SparkSession, data_dir: str, database: str, location: str | None = None
) -> DataFrame:
    """Rebuild ``sales`` from order lines, orders, products and customers, partitioned by month."""
    return sales_fact_build(spark, data_dir, Database.create(spark, database, location))


def export_items(
    spark: SparkSession,
    data_dir: str,
    table: str,
    output_path: str,
    store_name: str = items.STORE_NAME,
    max_puts: int = MAX_PUTS,
) -> DataFrame:
    """Export a typed table as batch-write requests, overwriting the previous export."""
    return export_requests(
        load_table(spark, data_dir, table), output_path, store_name, max_puts
    )


def load_warehouse(
    spark: SparkSession,
    data_source: str,
    database: str,
    location: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Load the wholesale CSV exports into typed tables and reconcile row counts."""
    target_db = Database.create(spark, database, location)
    return warehouse.load_warehouse(target_db, data_source, multi_line=multi_line)


def build_shop(
    spark: SparkSession, data_dir: str, database: str, location: str | None = None
) -> DataFrame:
    """Load the shop's customers, products and orders, enforcing their constraints."""
    return shop_database_build(
        spark, data_dir, Database.create(spark, database, location)
    )


def register_months(
    spark: SparkSession,
    csv_path: str,
    database: str,
    table: str,
    months: Sequence[int] = flight_lake.FIRST_MONTHS,
) -> DataFrame:
    """Register monthly CSV partitions in an external table and count its flights per day."""
    target_db = Database.create(spark, database)
    external_table = flight_lake.register_month_partitions(
        target_db, table, csv_path, months
    )
    return flight_lake.count_flights_per_day(external_table)


def write_items(
    spark: SparkSession,
    store_path: str,
    request_files: Sequence[str],
    store_name: str = items.STORE_NAME,
) -> DataFrame:
    """Apply batch-write request files to the store, ordered after all previous batches."""
    store = ItemStore(spark, store_path, store_name)
    store.apply(read_request_files(spark, request_files, store.next_batch_id()))
    return store.scan()


def scan_items(
    spark: SparkSession,
    store_path: str,
    where: Condition | None = None,
    attributes: Sequence[str] = (),
    page_size: int | None = None,
    after: tuple[str, str] | None = None,
    max_items: int | None = None,
) -> DataFrame:
    """Scan the store, applying the filter before projection and pagination."""
    items_df = ItemStore(spark, store_path).scan()
    if where:
        items_df = items_df.where(compare_attribute(*where))
    if attributes:
        items_df = items_df.withColumn("item", project_attributes(attributes))
    if after:
        items_df = items.filter_after_key(items_df, after)
    if page_size is not None:
        items_df = items.get_next_page(items_df, page_size)
    return items_df if max_items is None else items_df.limit(max_items)


def query_items(spark: SparkSession, store_path: str, clientid: str) -> DataFrame:
    """Fetch one client's items by partition key."""
    return ItemStore(spark, store_path).lookup(clientid)


def rank_products(
    stream: DataFrame,
    products_path: str,
    output: str,
    limit: int = 10,
    every: str | None = None,
) -> DataFrame:
    """Maintain the ``ranking`` table of best-selling products from a stream of order lines."""
    products_df = stream.sparkSession.read.parquet(products_path)
    return records.rank_products(stream, products_df, output, limit, every)


COMMANDS = {
    "top-products": Command(
        "rank products by units sold, CSV to CSV", write_top_products
    ),
    "redact": Command("mask phone numbers, CSV to Parquet", redact_files),
    "train-detector": Command("learn phone numbers from marked notes", train_detector),
    "load-warehouse": Command("load CSV exports into typed tables", load_warehouse),
    "build-shop": Command("load the shop database under its keys", build_shop),
    "build-sales": Command("join order lines into one sales table", build_sales),
    "import-reviews": Command("import the review files of a manifest", import_reviews),
    "flights-to-lake": Command(
        "convert flight CSV to Parquet", flight_lake.convert_to_lake
    ),
    "top-origins": Command(
        "rank the lake's origins by departures", flight_lake.top_origins
    ),
    "register-months": Command(
        "declare a table over monthly CSV folders", register_months
    ),
    "store-write": Command("apply request files to the item store", write_items),
    "store-scan": Command("filter, project and page the item store", scan_items),
    "store-query": Command("fetch one client's items", query_items),
    "store-export": Command("publish a table as request bodies", export_items),
    "report": Command("run a report over a folder of tables", report),
    "sql": Command("query a folder of tables in SQL", run_sql),
    "read-table": Command("read a table that a job keeps", read_table),
    "cluster-table": Command("rewrite such a table for lookups", cluster_table),
    "add-primary-key": Command("check such a table and enforce a key", add_primary_key),
    "redact-new": Command(
        "redact the CSV files that are new", deliveries.redact_new_files
    ),
    "product-units": Command(
        "add new order lines to totals", deliveries.total_product_units
    ),
    "follow-store": Command(
        "apply streamed requests", deliveries.follow_requests, WRITE_REQUESTS_SCHEMA
    ),
    "ingest-records": Command(
        "decode and store each record once", records.ingest_records, RECORDS_SCHEMA
    ),
    "redact-records": Command(
        "store text records redacted", records.redact_records, RECORDS_SCHEMA
    ),
    "order-records": Command(
        "store records in order by key", records.order_by_key, RECORDS_SCHEMA
    ),
    "throughput": Command(
        "measure streams per minute", records.measure_throughput, RECORDS_SCHEMA
    ),
    "collapse-retries": Command(
        "keep one record per payload", records.collapse_retries, RECORDS_SCHEMA
    ),
    "rank-products": Command(
        "keep the best sellers current", rank_products, RECORDS_SCHEMA
    ),
    "hot-keys": Command(
        "spot the keys with the most load", records.spot_hot_keys, RECORDS_SCHEMA
    ),
    "memory-metric": Command(
        "keep usage per machine", memory.publish_metric, MEMORY_SAMPLES_SCHEMA
    ),
    "memory-alarm": Command(
        "keep usage and alarm states", memory.evaluate_alarms, MEMORY_SAMPLES_SCHEMA
    ),
    "announce-alarms": Command(
        "emit final states", memory.announce_closed_periods, MEMORY_SAMPLES_SCHEMA
    ),
    "alarm-history": Command(
        "keep alarm changes", memory.track_alarm_changes, MEMORY_SAMPLES_SCHEMA
    ),
    "reporting-gaps": Command(
        "find silent machines", memory.find_reporting_gaps, MEMORY_SAMPLES_SCHEMA
    ),
    "late-samples": Command(
        "set late samples aside", memory.route_late_samples, MEMORY_SAMPLES_SCHEMA
    ),
    "fleet-usage": Command(
        "keep hourly p50, p95", memory.track_hourly_percentiles, MEMORY_SAMPLES_SCHEMA
    ),
}
