"""Streaming jobs that process all available input from the feeds in a data directory.

Reusing ``output`` processes only the files that have arrived since the previous run. If no
``output`` is given, the job starts from the beginning in a scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stowline.functions.attributes import get_number_attributes, get_string_attributes
from stowline.jobs.item_store import ItemStore
from stowline.operators import items
from stowline.schemas import feeds
from stowline.sources.storage import scratch_path
from stowline.sources.tables import load_table, table_path
from stowline.streaming import deliveries, memory, records
from stowline.streaming.memory import DEFAULT_THRESHOLD
from stowline.streaming.runner import stream_files


def stream_record_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest and deduplicate records, returning each payload's decode status, size and text."""
    ingested_df = records.ingest_records(
        _read_record_stream(spark, data_dir), _folder(spark, output)
    )
    metadata_columns = "sequence_number", "stream_name", "partition_key", "arrived_at"
    return ingested_df.select(
        *metadata_columns, "status", "payload_bytes", "payload_text"
    )


def stream_key_order(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each record's position and previous sequence number within its partition key."""
    stored_df = records.order_by_key(
        _read_record_stream(spark, data_dir), _folder(spark, output)
    )
    return records.add_key_positions(stored_df)


def stream_minute_throughput(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count records, distinct keys, payload bytes and invalid records per stream and minute."""
    return records.measure_throughput(
        _read_record_stream(spark, data_dir), _folder(spark, output)
    )


def stream_retry_dedup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate retries by stream, key and payload, keeping the first record and a put count."""
    return records.collapse_retries(
        _read_record_stream(spark, data_dir), _folder(spark, output)
    )


def stream_phone_redaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return all text records with phone numbers redacted."""
    return records.redact_records(
        _read_record_stream(spark, data_dir), _folder(spark, output)
    )


def stream_top_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the top ten catalogue products by units sold in the streamed order lines."""
    products = load_table(spark, data_dir, "products")
    return records.rank_products(
        _read_record_stream(spark, data_dir), products, _folder(spark, output)
    )


def stream_hot_keys_approx(
    spark: SparkSession, data_dir: str, output: str | None = None, share: float = 0.01
) -> DataFrame:
    """Return hot partition keys (at least ``share`` of the load) with their estimated load."""
    return records.spot_hot_keys(
        _read_record_stream(spark, data_dir), _folder(spark, output), share
    )


def store_stream_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert requests, which may arrive out of order, and return each item with its version."""
    requests = stream_files(
        spark, table_path(data_dir, "store_batches"), feeds.WRITE_REQUESTS_SCHEMA
    )
    output_dir = _folder(spark, output)
    deliveries.follow_requests(requests, output_dir)
    return ItemStore(spark, output_dir).scan(
        *items.VERSION_COLUMNS,
        *get_string_attributes("category", "colour"),
        *get_number_attributes("qty"),
    )


def memory_minute_metric(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the average and maximum memory usage per instance and minute."""
    metric = memory.publish_metric(
        _read_sample_stream(spark, data_dir), _folder(spark, output)
    )
    minute = col("period_start").alias("minute_start")
    return metric.select("instance_id", minute, "samples", "avg_usage", "max_usage")


def memory_alarm_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    period_minutes: int = 5,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return the average memory usage and alarm state per instance and period."""
    samples = _read_sample_stream(spark, data_dir)
    return memory.evaluate_alarms(
        samples, _folder(spark, output), period_minutes, threshold
    )


def memory_alarm_announcements(
    spark: SparkSession, data_dir: str, output: str | None = None, flush: bool = True
) -> DataFrame:
    """Emit the alarm state of each five-minute period once.

    With ``flush``, periods still open at the end of the run are emitted too.
    """
    samples = _read_sample_stream(spark, data_dir)
    return memory.announce_closed_periods(samples, _folder(spark, output), flush=flush)


def memory_alarm_transitions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return the minutes in which an instance's alarm state changes.

    An alarm fires after three consecutive minutes above ``threshold``.
    """
    return memory.track_alarm_changes(
        _read_sample_stream(spark, data_dir), _folder(spark, output), threshold
    )


def memory_reporting_gaps(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find gaps in each instance's samples, which are expected every minute."""
    return memory.find_reporting_gaps(
        _read_sample_stream(spark, data_dir), _folder(spark, output)
    )


def memory_late_sample_routing(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    allowed_delay_minutes: int = 10,
) -> DataFrame:
    """Count on-time, late and invalid samples per minute across the fleet.

    The reported average usage includes only on-time samples.
    """
    samples = _read_sample_stream(spark, data_dir)
    return memory.route_late_samples(
        samples, _folder(spark, output), allowed_delay_minutes
    )


def memory_hourly_percentiles_approx(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the approximate fleet-wide p50 and p95 of memory usage per hour."""
    return memory.track_hourly_percentiles(
        _read_sample_stream(spark, data_dir), _folder(spark, output)
    )


def _read_record_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_files(
        spark, table_path(data_dir, "stream_records"), feeds.RECORDS_SCHEMA
    )


def _read_sample_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_files(
        spark, table_path(data_dir, "memory_samples"), feeds.MEMORY_SAMPLES_SCHEMA
    )


def _folder(spark: SparkSession, output: str | None) -> str:
    return output or scratch_path(spark, "stream")
