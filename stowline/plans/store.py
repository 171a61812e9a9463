"""Scans and reports over the keyed order store built from the write requests table.

Reports that persist the items write to ``output``, or to a scratch directory if none is given.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, when

from stowline.functions.attributes import (
    compare_attribute,
    get_number_attribute,
    get_number_attributes,
    get_string_attribute,
    get_string_attributes,
)
from stowline.functions.clock import month_start, unpadded_utc_time
from stowline.jobs.item_store import ItemStore
from stowline.operators import items
from stowline.operators.items import KEY_COLUMNS
from stowline.sources.storage import scratch_path
from stowline.sources.tables import load_table


def store_load_and_update(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    import_until: int | None = None,
) -> DataFrame:
    """Run an initial load, upsert the remaining requests, and scan the store.

    The initial load covers batch ids through ``import_until``, which defaults to the mean id.
    """
    requests = load_table(spark, data_dir, "store_batches")
    if import_until is None:
        import_until = int(requests.agg(avg("batch_id")).first()[0] or 0)
    store = ItemStore(spark, output or scratch_path(spark, "store"))
    store.apply(requests.where(col("batch_id") <= import_until))
    store.apply(requests.where(col("batch_id") > import_until))
    return store.scan(
        *get_string_attributes("sku", "category", "colour", "brand", "model", "finish"),
        *get_number_attributes("qty", "price"),
        get_string_attribute("size").alias("size_s"),
        get_number_attribute("size").alias("size_n"),
        get_string_attribute("weight").alias("weight_s"),
        get_number_attribute("weight").alias("weight_n"),
    )


def store_client_lookup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    clientid: str = "chris@example.com",
) -> DataFrame:
    """Write all items, then look up one client's items by key without a full scan."""
    store = ItemStore(spark, output or scratch_path(spark, "store"))
    store.apply(load_table(spark, data_dir, "store_batches"))
    return store.lookup(clientid).select(
        *KEY_COLUMNS,
        unpadded_utc_time(col("created")).alias("created_at"),
        *get_string_attributes("sku", "category"),
        *get_number_attributes("qty", "price"),
    )


def store_attribute_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item attribute with its type tag, raw text and numeric value, if any."""
    return items.decode_attributes(_load_items(spark, data_dir))


def store_attribute_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile attribute frequencies and flag attributes that occur with both type tags."""
    return items.profile_attributes(_load_items(spark, data_dir))


def store_projection(
    spark: SparkSession,
    data_dir: str,
    attributes: Sequence[str] = ("created", "category", "colour"),
) -> DataFrame:
    """Select the given string attributes from every item. Missing attributes are null."""
    projection = {
        name: get_string_attribute(name)
        for name in attributes
        if name not in KEY_COLUMNS
    }
    return _load_items(spark, data_dir, projection).select(*attributes)


def store_size_filter(
    spark: SparkSession, data_dir: str, size: int | Decimal = 12
) -> DataFrame:
    """Return items with a numeric size of at least ``size``. String sizes never match."""
    is_equal, is_greater = (compare_attribute("size", op, size) for op in ("=", ">"))
    projection = {
        "comparison": when(is_equal, "equal").when(is_greater, "greater"),
        "size_n": get_number_attribute("size"),
        "category": get_string_attribute("category"),
    }
    return (
        _load_items(spark, data_dir, projection)
        .dropna(subset="comparison")
        .select(*KEY_COLUMNS, *projection)
    )


def store_client_scan(
    spark: SparkSession, data_dir: str, clientid: str = "chris@example.com"
) -> DataFrame:
    """Return all attributes of one client's items using a filtered scan instead of a key lookup.

    A put never moves an item to another client, so the filter is applied before the shuffle.
    """
    client_entries = _entries(spark, data_dir).where(
        compare_attribute("clientid", "=", clientid)
    )
    return items.decode_attributes(items.get_latest_puts(client_entries))


def store_paged_scan(
    spark: SparkSession, data_dir: str, page_size: int = 2
) -> DataFrame:
    """Return each item's key with its page number and position within the page."""
    return items.paginate(
        _load_items(spark, data_dir, {}).select(*KEY_COLUMNS), page_size
    )


def store_scan_one_item(
    spark: SparkSession, data_dir: str, limit: int = 1
) -> DataFrame:
    """Return up to ``limit`` arbitrary items from the store."""
    projection = {name: get_string_attribute(name) for name in ("sku", "category")}
    return (
        _load_items(spark, data_dir, projection)
        .select(*KEY_COLUMNS, *projection)
        .limit(limit)
    )


def store_put_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each put as ``inserted``, ``replaced``, ``unchanged`` or ``refused``."""
    return items.classify_put_outcomes(_entries(spark, data_dir))


def store_refused_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected entries to resubmit: malformed files (position 0) and puts without a key."""
    return items.get_rejected_entries(_entries(spark, data_dir)).drop("text")


def store_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate item count, distinct clients and revenue by month and category."""
    revenue = get_number_attribute("qty").cast("double") * get_number_attribute(
        "price"
    ).cast("double")
    month = month_start(unpadded_utc_time(col("created"))).alias("order_month")
    return (
        _load_items(
            spark,
            data_dir,
            {"category": get_string_attribute("category"), "value": revenue},
        )
        .groupBy(month, "category")
        .agg(
            count("*").alias("item_count"),
            count_distinct("clientid").alias("client_count"),
            F.sum("value").alias("revenue"),
        )
    )


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return items.read_entries(load_table(spark, data_dir, "store_batches"))


def _load_items(
    spark: SparkSession, data_dir: str, columns: Mapping[str, Column] | None = None
) -> DataFrame:
    return items.get_latest_puts(_entries(spark, data_dir), columns)
