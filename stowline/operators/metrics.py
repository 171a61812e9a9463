"""Compute memory usage metrics, alarm states and reporting gaps from memory samples."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    getbit,
    lag,
    length,
    lit,
    sequence,
    shiftleft,
    when,
    window,
)

from stowline.functions.clock import epoch_minute, epoch_minute_to_timestamp

# The namespace, name and unit under which the metric is published.
METRIC_METADATA = {
    "namespace": "Custom/Memory",
    "metric_name": "MemUsage",
    "unit": "Percent",
}

ALARM = "ALARM"
OK = "OK"


def has_instance_id() -> Column:
    """Return whether a sample has a non-empty instance ID."""
    return col("instance_id") != ""


def is_valid_sample() -> Column:
    """Return whether a sample has an instance ID and in-range readings; treat null as false."""
    total = col("mem_total")
    return has_instance_id() & (total > 0) & col("mem_available").between(0, total)


def memory_usage_percent() -> Column:
    """Return the percentage of memory in use, truncated to an integer; null for an invalid sample."""
    total = col("mem_total").cast("double")
    available = col("mem_available").cast("double")
    return when(is_valid_sample(), ((total - available) / total * 100).cast("int"))


def get_valid_usage_samples(samples: DataFrame) -> DataFrame:
    """Return the instance ID, timestamp and ``usage`` of each valid sample."""
    return samples.where(is_valid_sample()).select(
        "instance_id", "sampled_at", memory_usage_percent().alias("usage")
    )


def build_usage_datapoints(samples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return metric datapoints for the valid samples, and the invalid samples unchanged."""
    datapoints = (
        get_valid_usage_samples(samples)
        .withColumns({**metric_metadata_columns(), "metric_value": col("usage")})
        .select(
            "namespace",
            "metric_name",
            "instance_id",
            "sampled_at",
            "metric_value",
            "unit",
        )
    )
    return datapoints, samples.where(memory_usage_percent().isNull())


def metric_metadata_columns() -> dict[str, Column]:
    """Return the metric's namespace, name and unit as literal columns."""
    return {name: lit(value) for name, value in METRIC_METADATA.items()}


def tumbling_window(minutes: int) -> Column:
    """Return a tumbling window over ``sampled_at``, aligned to the hour."""
    if minutes < 1 or (60 % minutes and minutes % 60):
        raise ValueError("a period must divide an hour or be a whole number of hours")
    return window("sampled_at", f"{minutes} minutes")


def aggregate_usage_by_period(usage_samples: DataFrame, minutes: int) -> DataFrame:
    """Compute mergeable usage aggregates (count, sum and maximum) per instance and period."""
    return (
        usage_samples.groupBy("instance_id", tumbling_window(minutes).alias("period"))
        .agg(
            count("*").alias("samples"),
            F.sum("usage").alias("usage_sum"),
            F.max("usage").alias("max_usage"),
        )
        .withColumn("period_start", col("period.start"))
        .drop("period")
    )


def compute_alarm_states(period_stats: DataFrame, threshold: float) -> DataFrame:
    """Return each period's average usage and alarm state: ALARM if it exceeds ``threshold``."""
    state = when(average_usage() > threshold, ALARM).otherwise(OK).alias("alarm_state")
    return period_stats.select(
        "instance_id",
        "period_start",
        "samples",
        average_usage().alias("avg_usage"),
        state,
    )


def average_usage() -> Column:
    """Return the average usage for a row from :func:`aggregate_usage_by_period`."""
    return col("usage_sum") / col("samples")


def compute_sustained_alarm_states(
    minute_stats: DataFrame, threshold: float, window_minutes: int
) -> DataFrame:
    """Add ``state``: ALARM if the last ``window_minutes`` clock minutes all breach the threshold.

    Each instance has one row per minute regardless of its sample rate, which bounds the window.
    """
    trailing_window = (
        Window.partitionBy("instance_id")
        .orderBy(epoch_minute(col("period_start")))
        .rangeBetween(1 - window_minutes, 0)
    )
    breaches = count_if(average_usage() > threshold).over(trailing_window)
    return minute_stats.withColumn(
        "state", when(breaches == window_minutes, ALARM).otherwise(OK)
    )


def find_state_transitions(states: DataFrame, initial_state: Column) -> DataFrame:
    """Return the minutes at which an instance changes state, starting from ``initial_state``."""
    previous_state = lag("state").over(
        Window.partitionBy("instance_id").orderBy("period_start")
    )
    return (
        states.withColumn("earlier", coalesce(previous_state, initial_state))
        .where(col("state") != col("earlier"))
        .select("instance_id", "period_start", "state")
        .toDF("instance_id", "minute_start", "new_state")
    )


def silent_stretches(
    hourly_bitmaps: DataFrame, hour_col: str, bitmap_col: str
) -> DataFrame:
    """Find reporting gaps: runs of missing minutes between two reported minutes.

    ``hourly_bitmaps`` has one row per instance and epoch hour, with a bit set per reported minute.
    Only those rows are shuffled and sorted; the minutes are exploded afterwards.
    """
    bitmap = col(bitmap_col)

    def last_reported_minute(mask: Column) -> Column:
        return when(mask > 0, col(hour_col) * 60 + length(F.bin(mask)) - 1)

    previous_report = lag(last_reported_minute(bitmap)).over(
        Window.partitionBy("instance_id").orderBy(hour_col)
    )
    run_starts = bitmap.bitwiseAND(bitwise_not(shiftleft(bitmap, 1)))
    preceding_bits = bitmap.bitwiseAND(minute_bit(col("minute")) - 1)
    gap_start = coalesce(last_reported_minute(preceding_bits), "reported_before") + 1
    gap_end = col(hour_col) * 60 + col("minute")
    return (
        hourly_bitmaps.withColumn("reported_before", previous_report)
        .withColumn("minute", explode(sequence(lit(0), lit(59))))
        .where((getbit(run_starts, "minute") == 1) & (gap_end > gap_start))
        .select(
            "instance_id",
            epoch_minute_to_timestamp(gap_start).alias("gap_start"),
            epoch_minute_to_timestamp(gap_end).alias("gap_end"),
            (gap_end - gap_start).alias("missing_minutes"),
        )
    )


def minute_bit(minute: Column) -> Column:
    """Return the bitmask for a minute of the hour."""
    return call_function("shiftleft", lit(1).cast("bigint"), minute)


def compute_histogram_percentiles(
    histogram: DataFrame, group_cols: Sequence[str], percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute total ``samples`` and the named percentiles per group from a ``usage`` histogram."""
    group_window = Window.partitionBy(*group_cols)
    cumulative = histogram.withColumns(
        {
            "reached": F.sum("samples").over(group_window.orderBy("usage")),
            "total": F.sum("samples").over(group_window),
        }
    )
    cumulative_count = col("reached")
    total = col("total")
    percentile_exprs = [
        F.min(when(cumulative_count * 100 >= total * percent, col("usage"))).alias(name)
        for name, percent in percentiles.items()
    ]
    return cumulative.groupBy(*group_cols).agg(
        F.sum("samples").alias("samples"), *percentile_exprs
    )
