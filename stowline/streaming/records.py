"""Streaming jobs for keyed base64 records with at-least-once, out-of-order delivery.

Each job takes a stream and an output directory, and returns the stored result once the stream
terminates. A redelivered record is an exact copy with the same arrival hour as the original, so
deduplication only needs to check the stored records for that hour.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    get,
    inline,
    length,
    lit,
    min_by,
    sha2,
    size,
    spark_partition_id,
    split,
    to_json,
    unhex,
    when,
    window,
)

from stowline.functions.cells import cast_if_matches, parse_cell
from stowline.functions.clock import epoch_hour
from stowline.functions.payloads import decode_base64, utf8_text
from stowline.functions.phones import MASK
from stowline.models.phone_detector import PhoneDetector
from stowline.operators.ordering import with_row_number_and_lag
from stowline.operators.redaction import RedactionPolicy
from stowline.operators.rowwise import with_columns_evaluated_once
from stowline.schemas.wholesale import QUANTITY_TYPE
from stowline.sources.parquet import cluster_by_range
from stowline.sources.stored_table import StoredTable
from stowline.streaming.runner import pin_settings, run_batches
from stowline.streaming.state import (
    HOUR_COLUMN,
    merge_aggregates,
    sort_by_hour,
    output_table,
    unseen,
)

ORDER_LINE_STREAM = "order-lines"

_SEQUENCE_COLUMN = "sequence_number"
_PARTITION_COLUMNS = ("stream_name", "partition_key")
_SKETCH_MERGE_GROUPS = 256


def ingest_records(
    records: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Append deduplicated records to the ``records`` table with their decoded ``payload``.

    ``status`` is "text", "binary" or "invalid"; an invalid record keeps its ``raw_data``.
    """
    table = _record_table(records, output)

    def process_batch(batch_df: DataFrame, token: str) -> None:
        with unseen(table, batch_df) as new_df:
            table.append(_decode_payloads(sort_by_hour(new_df)), token)

    run_batches(_add_epoch_hour(records), output, process_batch, every)
    return table.read().drop(HOUR_COLUMN)


def redact_records(
    records: DataFrame,
    output: str,
    mask: str = MASK,
    sensitivity: str | None = None,
    detector: PhoneDetector | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append deduplicated text records to the ``records`` table with phone numbers masked.

    Payloads are redacted before the first shuffle, so raw payloads are never written anywhere.
    """
    table = _record_table(records, output)
    policy = RedactionPolicy.of(mask, sensitivity, detector)
    pin_settings(records, output, **policy.settings)
    redacted_df = with_columns_evaluated_once(
        _extract_payload_text(_add_epoch_hour(records)),
        found=policy.redact(col("text")),
    ).select(
        *table.key,
        "stream_name",
        col("found.text").alias("redacted_text"),
        col("found.count").alias("phone_count"),
    )

    def process_batch(batch_df: DataFrame, token: str) -> None:
        with unseen(table, batch_df) as new_df:
            table.append(sort_by_hour(new_df), token)

    run_batches(redacted_df, output, process_batch, every)
    return table.read().drop(HOUR_COLUMN)


def order_by_key(
    records: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Append deduplicated records to ``records``, clustered by key and sequence number."""
    table = _record_table(
        records, output, layout=(HOUR_COLUMN, *_PARTITION_COLUMNS, _SEQUENCE_COLUMN)
    )

    def process_batch(batch_df: DataFrame, token: str) -> None:
        with unseen(table, batch_df) as new_df:
            table.append(
                cluster_by_range(new_df, (*_PARTITION_COLUMNS, _SEQUENCE_COLUMN)), token
            )

    run_batches(_add_epoch_hour(records), output, process_batch, every)
    return table.read().drop(HOUR_COLUMN)


def add_key_positions(stored_df: DataFrame) -> DataFrame:
    """Return each record's ``key_position`` and previous sequence number within its key.

    Both are computed at read time because a late record renumbers all subsequent records.
    """
    keys_df = stored_df.select(_SEQUENCE_COLUMN, *_PARTITION_COLUMNS)
    lag_columns = {"previous_sequence_number": _SEQUENCE_COLUMN}
    return with_row_number_and_lag(
        keys_df, _PARTITION_COLUMNS, [_SEQUENCE_COLUMN], "key_position", lag_columns
    )


def measure_throughput(
    records: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Maintain record, distinct key and payload byte counts per stream and minute in ``minutes``.

    Distinct counts are not additive, so the minutes affected by a batch are recomputed from the
    ``records`` table, which stores each record's key and size but not its payload.
    """
    table = _record_table(records, output)
    minutes_table = output_table(
        records, output, "minutes", ("stream_name", "minute_start")
    )
    sizes_df = _add_epoch_hour(records).select(
        *table.key,
        *_PARTITION_COLUMNS,
        window("arrived_at", "1 minute")["start"].alias("minute_start"),
        length(decode_base64(col("data"))).alias("size"),
    )

    def process_batch(batch_df: DataFrame, token: str) -> None:
        with unseen(table, batch_df) as new_df:
            affected_df = table.append(sort_by_hour(new_df), token)
        if minutes_table.exists():
            affected_keys_df = affected_df.select(*minutes_table.key).distinct()
            affected_df = table.lookup(affected_df, [HOUR_COLUMN]).join(
                affected_keys_df, minutes_table.key, "left_semi"
            )
        metrics_df = affected_df.groupBy(*minutes_table.key).agg(
            count("*").alias("record_count"),
            count_distinct("partition_key").alias("key_count"),
            coalesce(F.sum("size"), lit(0)).alias("payload_bytes"),
            count_if(col("size").isNull()).alias("invalid_records"),
        )
        minutes_table.upsert(metrics_df, token)

    run_batches(sizes_df, output, process_batch, every)
    return minutes_table.read()


def collapse_retries(
    records: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Store the first record and the put count for each stream, key and payload in ``kept``.

    A producer retry can arrive arbitrarily late, so earlier puts are looked up by SHA-256 digest.
    Payloads are stored separately in ``payloads``, which no micro-batch reads.
    """
    seen_table = _record_table(records, output)
    deduplicated_table = output_table(records, output, "kept", ("digest",))
    payloads_table = output_table(records, output, "payloads")
    dedup_columns = (*_PARTITION_COLUMNS, "data")
    digest = unhex(sha2(to_json(array(*dedup_columns)), 256)).alias("digest")
    agg_exprs = (
        F.min(_SEQUENCE_COLUMN).alias(_SEQUENCE_COLUMN),
        min_by("arrived_at", _SEQUENCE_COLUMN).alias("arrived_at"),
        F.sum("put_count").alias("put_count"),
    )

    def process_batch(batch_df: DataFrame, token: str) -> None:
        with unseen(seen_table, batch_df) as new_df:
            payloads_df = (
                new_df.select(*dedup_columns).distinct().select(digest, *dedup_columns)
            )
            puts_df = new_df.select(
                digest, _SEQUENCE_COLUMN, "arrived_at", lit(1).alias("put_count")
            )
            if deduplicated_table.exists():
                existing_df = deduplicated_table.lookup(batch_df.select(digest))
                payloads_df, puts_df = payloads_df.join(
                    existing_df, "digest", "left_anti"
                ), puts_df.union(existing_df)
            payloads_table.append(payloads_df, token)
            deduplicated_table.upsert(
                puts_df.groupBy("digest")
                .agg(*agg_exprs)
                .sortWithinPartitions("digest"),
                token,
            )
        # Mark records as seen last, so a batch replayed before this write still treats them as new.
        with unseen(seen_table, batch_df.select(*seen_table.key)) as new_df:
            seen_table.append(sort_by_hour(new_df), token)

    run_batches(_add_epoch_hour(records), output, process_batch, every)
    first_puts_df = deduplicated_table.read().join(payloads_table.read(), "digest")
    return first_puts_df.select(
        _SEQUENCE_COLUMN, *dedup_columns, "arrived_at", "put_count"
    )


def rank_products(
    records: DataFrame,
    products: DataFrame,
    output: str,
    limit: int = 10,
    every: str | None = None,
) -> DataFrame:
    """Maintain the ``ranking`` table of best-selling products from the order line stream.

    ``totals`` tracks units for every product, since a return can push a product out of the top N.
    """
    order_lines_table = _record_table(records, output)
    totals_table = output_table(records, output, "totals", ("productid",))
    ranking_table = output_table(records, output, "ranking")
    names_df = products.groupBy("productid").agg(
        F.min("productname").alias("productname")
    )

    def process_batch(batch_df: DataFrame, token: str) -> None:
        with unseen(order_lines_table, batch_df) as new_df:
            appended_df = order_lines_table.append(sort_by_hour(new_df), token)
        units_df = appended_df.groupBy("productid").agg(
            F.sum("quantity").alias("total_units_sold")
        )
        merge_aggregates(totals_table, units_df, {"total_units_sold": F.sum}, token)
        sales_df = names_df.join(totals_table.read(), "productid")
        ranking_table.replace(
            sales_df.orderBy(desc("total_units_sold"), "productid").limit(limit), token
        )

    run_batches(
        _parse_order_lines(_add_epoch_hour(records)), output, process_batch, every
    )
    return ranking_table.read()


def spot_hot_keys(
    records: DataFrame, output: str, share: float = 0.01, every: str | None = None
) -> DataFrame:
    """Estimate delivery counts for keys that receive at least ``share`` of all deliveries.

    The only state is a fixed-size frequent-items ``sketch``. Its error is always below a quarter
    of ``share``, so every hot key is returned and keys at half the threshold never are.
    """
    if not 1e-4 <= share <= 1:
        raise ValueError("the share must lie between 0.0001 and 1")
    pin_settings(records, output, share=share)
    sketch_table = output_table(records, output, "sketch")
    max_items_tracked = math.ceil(15 / share)

    def process_batch(batch_df: DataFrame, token: str) -> None:
        # Merge the per-task sketches in two stages so that no single task reads them all.
        sketches_df = (
            batch_df.groupBy(
                (spark_partition_id() % _SKETCH_MERGE_GROUPS).alias("merger")
            )
            .agg(
                expr(
                    f"approx_top_k_accumulate(partition_key, {max_items_tracked})"
                ).alias("keys"),
                count("*").alias("deliveries"),
            )
            .drop("merger")
        )
        if sketch_table.exists():
            sketches_df = sketches_df.union(sketch_table.read())
        merged_df = sketches_df.groupBy(lit(0).alias("all")).agg(
            expr(f"approx_top_k_combine(keys, {max_items_tracked})").alias("keys"),
            F.sum("deliveries").alias("deliveries"),
        )
        sketch_table.replace(merged_df.drop("all"), token)

    run_batches(records.select("partition_key"), output, process_batch, every)
    top_keys = expr(f"approx_top_k_estimate(keys, {math.ceil(2 / share)})")
    return (
        sketch_table.read()
        .select("deliveries", inline(top_keys).alias("partition_key", "load_estimate"))
        .where(col("load_estimate") >= 0.75 * share * col("deliveries"))
        .drop("deliveries")
    )


def _record_table(
    records: DataFrame, output: str, layout: Sequence[str] = ()
) -> StoredTable:
    return output_table(
        records, output, "records", (HOUR_COLUMN, _SEQUENCE_COLUMN), layout
    )


def _add_epoch_hour(records: DataFrame) -> DataFrame:
    hour = epoch_hour(col("arrived_at")).alias(HOUR_COLUMN)
    return records.select(
        hour, _SEQUENCE_COLUMN, *_PARTITION_COLUMNS, "arrived_at", "data"
    )


def _decode_payloads(df: DataFrame) -> DataFrame:
    payload = col("payload")
    text = col("payload_text")
    status = (
        when(payload.isNull(), "invalid")
        .when(text.isNull(), "binary")
        .otherwise("text")
    )
    return (
        df.withColumn("payload", decode_base64(col("data")))
        .withColumns(
            {"payload_bytes": length(payload), "payload_text": utf8_text(payload)}
        )
        .withColumns(
            {"status": status, "raw_data": when(payload.isNull(), col("data"))}
        )
        .drop("data")
    )


def _extract_payload_text(df: DataFrame) -> DataFrame:
    return with_columns_evaluated_once(
        df, text=utf8_text(decode_base64(col("data")))
    ).dropna(subset="text")


def _parse_order_lines(df: DataFrame) -> DataFrame:
    """Product and quantity of each payload ``orderid,productid,unitprice,quantity,discount``."""
    text_df = _extract_payload_text(df.where(col("stream_name") == ORDER_LINE_STREAM))
    fields_df = with_columns_evaluated_once(text_df, fields=split("text", ",")).where(
        size("fields") == 5
    )
    parsed_df = with_columns_evaluated_once(
        fields_df,
        productid=cast_if_matches(get("fields", 1), "[0-9]{1,18}", "bigint"),
        quantity=parse_cell(get("fields", 3), QUANTITY_TYPE),
    )
    return parsed_df.select(
        HOUR_COLUMN, _SEQUENCE_COLUMN, "productid", "quantity"
    ).dropna()
