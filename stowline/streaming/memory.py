"""Streaming jobs for memory usage samples.

Each job takes the stream and an output directory, and returns its stored result after the stream
terminates. Late samples are never dropped, except in :func:`announce_closed_periods`.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    make_dt_interval,
    max_by,
    minute,
    try_divide,
    when,
)

from stowline.functions.cells import equals_any
from stowline.functions.clock import epoch_hour, epoch_minute
from stowline.operators import metrics
from stowline.operators.keyed import latest_per_key
from stowline.schemas.spec import Field, TableSpec
from stowline.sources.storage import cached
from stowline.sources.stored_table import MAX_PUSHDOWN_VALUES, StoredTable
from stowline.sources.tables import create_literal_df
from stowline.streaming.runner import pin_settings, run_batches
from stowline.streaming.state import HOUR_COLUMN, merge_aggregates, output_table

DEFAULT_THRESHOLD = 80.0

_PERIOD_KEY = ("instance_id", "period_start")
_CHANGE_KEY = ("instance_id", "minute_start")
# Sentinel epoch minute that precedes any timestamp.
_UNSET_MINUTE = -(1 << 40)


class _WatermarkState(NamedTuple):
    """The most recently closed range and the latest accepted event time, in epoch minutes."""

    closed_from: int = _UNSET_MINUTE
    closed_until: int = _UNSET_MINUTE
    newest: int = _UNSET_MINUTE


_WATERMARK_SPEC = TableSpec(
    "clock", tuple(Field(name, "bigint") for name in _WatermarkState._fields)
)


def publish_metric(
    samples: DataFrame, output: str, period_minutes: int = 1, every: str | None = None
) -> DataFrame:
    """Maintain memory usage per instance and period in the ``metric`` table."""
    pin_settings(samples, output, period_minutes=period_minutes)
    metric_table = _metric_table(samples, output)

    def process_batch(batch_df: DataFrame, token: str) -> None:
        _merge_metric_batch(metric_table, batch_df, period_minutes, token)

    run_batches(metrics.get_valid_usage_samples(samples), output, process_batch, every)
    return metric_table.read()


def evaluate_alarms(
    samples: DataFrame,
    output: str,
    period_minutes: int = 5,
    threshold: float = DEFAULT_THRESHOLD,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``metric`` and ``alarms``, flagging periods whose mean exceeds the threshold."""
    pin_settings(samples, output, period_minutes=period_minutes, threshold=threshold)
    metric_table = _metric_table(samples, output)
    alarms_table = output_table(samples, output, "alarms", _PERIOD_KEY)

    def process_batch(batch_df: DataFrame, token: str) -> None:
        updated_df = _merge_metric_batch(metric_table, batch_df, period_minutes, token)
        alarms_table.upsert(metrics.compute_alarm_states(updated_df, threshold), token)

    run_batches(metrics.get_valid_usage_samples(samples), output, process_batch, every)
    return alarms_table.read()


def announce_closed_periods(
    samples: DataFrame,
    output: str,
    period_minutes: int = 5,
    threshold: float = DEFAULT_THRESHOLD,
    wait_minutes: int = 10,
    flush: bool = False,
    every: str | None = None,
) -> DataFrame:
    """Append each period's final alarm state to ``announcements`` exactly once.

    This suits consumers that cannot handle updates, such as a pager. A period closes once a
    sample's event time and ingestion time are both ``wait_minutes`` past its end, so clock skew
    cannot close it early. ``flush`` closes all open periods after the stream terminates.

    Every sample is either aggregated or written to ``left_out`` with a ``reason``: "invalid",
    "ahead" (event time more than ``wait_minutes`` after ingestion) or "late" (period has closed).
    """
    settings = {"period_minutes": period_minutes, "wait_minutes": wait_minutes}
    pin_settings(samples, output, threshold=threshold, **settings)
    metric_table = _metric_table(samples, output)
    announcements_table = output_table(samples, output, "announcements", _PERIOD_KEY)
    rejected_table, watermark_table = (
        output_table(samples, output, name) for name in ("left_out", "clock")
    )
    event_minute = epoch_minute(col("sampled_at"))
    max_clock_skew = make_dt_interval(mins=lit(wait_minutes))

    def read_watermark() -> _WatermarkState:
        return (
            _WatermarkState(*watermark_table.read().first())
            if watermark_table.exists()
            else _WatermarkState()
        )

    def emit_closed_periods(watermark: _WatermarkState) -> None:
        start_minute = epoch_minute(col("period_start"))
        hours = range(watermark.closed_from // 60, -(-watermark.closed_until // 60))
        closed_df = metric_table.read_parts(
            hours,
            start_minute.between(watermark.closed_from, watermark.closed_until - 1),
        )
        announcements_table.append(
            metrics.compute_alarm_states(closed_df, threshold),
            f"until.{watermark.closed_until}",
        )

    def advance_watermark(
        previous: _WatermarkState, until: int, max_event_minute: int, token: str | None
    ) -> None:
        until = max(previous.closed_until, until // period_minutes * period_minutes)
        watermark_df = create_literal_df(
            samples.sparkSession,
            _WATERMARK_SPEC,
            [(previous.closed_until, until, max_event_minute)],
        )
        emit_closed_periods(
            _WatermarkState(*watermark_table.replace(watermark_df, token).first())
        )

    def process_batch(batch_df: DataFrame, token: str) -> None:
        watermark = read_watermark()
        rejection_reason = (
            when(metrics.memory_usage_percent().isNull(), "invalid")
            .when(col("sampled_at") > col("received_at") + max_clock_skew, "ahead")
            .when(event_minute < watermark.closed_until, "late")
        )
        with cached(batch_df.withColumn("reason", rejection_reason)) as classified_df:
            rejected_table.append(classified_df.dropna(subset="reason"), token)
            accepted_df = classified_df.where(col("reason").isNull())
            _merge_metric_batch(
                metric_table,
                metrics.get_valid_usage_samples(accepted_df),
                period_minutes,
                token,
            )
            capped_minute = least(event_minute, epoch_minute(col("received_at")))
            max_capped_minute, max_event_minute = (
                accepted_df.agg(F.max(capped_minute), F.max(event_minute))
                .fillna(_UNSET_MINUTE)
                .first()
            )
        advance_watermark(
            watermark,
            max_capped_minute - wait_minutes,
            max(max_event_minute, watermark.newest),
            token,
        )

    if watermark_table.exists():
        emit_closed_periods(read_watermark())
    run_batches(samples, output, process_batch, every)
    if flush:
        last_watermark = read_watermark()
        advance_watermark(
            last_watermark,
            last_watermark.newest + period_minutes,
            last_watermark.newest,
            None,
        )
    return announcements_table.read()


def track_alarm_changes(
    samples: DataFrame,
    output: str,
    threshold: float = DEFAULT_THRESHOLD,
    in_a_row: int = 3,
    every: str | None = None,
) -> DataFrame:
    """Maintain each instance's alarm state transitions, by minute, in the ``history`` table.

    The alarm is on while the last ``in_a_row`` consecutive minutes all exceed the threshold. A late
    sample may add, move or retract a transition; a retracted one remains as a null-state tombstone.
    ``machines`` holds each instance's latest transition, so in-order samples do not need history.
    """
    pin_settings(samples, output, threshold=threshold, in_a_row=in_a_row)
    metric_table = _metric_table(samples, output)
    history_table = output_table(samples, output, "history", _CHANGE_KEY)
    instance_state_table = output_table(samples, output, "machines", ("instance_id",))

    def process_batch(batch_df: DataFrame, token: str) -> None:
        updated_df = _merge_metric_batch(metric_table, batch_df, 1, token)
        replay_bounds_df = updated_df.groupBy("instance_id").agg(
            F.min("period_start").alias("since"), F.max(HOUR_COLUMN).alias("last_hour")
        )
        if not instance_state_table.exists():
            states_df = metrics.compute_sustained_alarm_states(
                updated_df, threshold, in_a_row
            )
            changes_df = history_table.upsert(
                metrics.find_state_transitions(states_df, lit(metrics.OK)), token
            )
            return save_instance_state(replay_bounds_df, changes_df, token)
        previous_state_df = instance_state_table.lookup(updated_df).withColumnRenamed(
            "last_hour", "hour_before"
        )
        replay_bounds_df = replay_bounds_df.join(
            previous_state_df, "instance_id", "left"
        )
        replay_bounds_df = replay_bounds_df.withColumn(
            "last_hour", greatest("last_hour", "hour_before")
        )
        with cached(replay_bounds_df):
            stored_changes_df = _get_last_state_changes(history_table, replay_bounds_df)
            changes_df = history_table.upsert(
                _recompute_state_changes(
                    metric_table,
                    stored_changes_df,
                    replay_bounds_df,
                    threshold,
                    in_a_row,
                ),
                token,
            )
            unaffected_df = stored_changes_df.where(
                col("minute_start") < col("since")
            ).drop("since")
            save_instance_state(
                replay_bounds_df, unaffected_df.union(changes_df.dropna()), token
            )

    def save_instance_state(
        replay_bounds_df: DataFrame, changes_df: DataFrame, token: str
    ) -> None:
        latest_df = latest_per_key(changes_df, ["instance_id"], ["minute_start"])
        state_df = replay_bounds_df.select("instance_id", "last_hour").join(
            latest_df, "instance_id", "left"
        )
        instance_state_table.upsert(state_df, token)

    run_batches(metrics.get_valid_usage_samples(samples), output, process_batch, every)
    return history_table.read().dropna()


def find_reporting_gaps(
    samples: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Return the gaps between the minutes in which each instance sent a sample, valid or not.

    The ``reported`` table tracks those minutes as one bitmask per instance and hour.
    """
    reported_table = output_table(
        samples, output, "reported", (HOUR_COLUMN, "instance_id")
    )
    heartbeats_df = samples.where(metrics.has_instance_id()).select(
        epoch_hour(col("sampled_at")).alias(HOUR_COLUMN),
        "instance_id",
        metrics.minute_bit(minute("sampled_at")).alias("minute"),
    )

    def process_batch(batch_df: DataFrame, token: str) -> None:
        bitmasks_df = batch_df.groupBy(*reported_table.key).agg(
            bit_or("minute").alias("minutes")
        )
        merge_aggregates(reported_table, bitmasks_df, {"minutes": bit_or}, token)

    run_batches(heartbeats_df, output, process_batch, every)
    return metrics.silent_stretches(reported_table.read(), HOUR_COLUMN, "minutes")


def route_late_samples(
    samples: DataFrame,
    output: str,
    allowed_delay_minutes: int = 10,
    every: str | None = None,
) -> DataFrame:
    """Aggregate on-time samples fleet-wide into ``minutes``; route late ones to ``late`` unchanged.

    Lateness is the delay between a sample's event and ingestion times, regardless of arrival order.
    """
    pin_settings(samples, output, allowed_delay_minutes=allowed_delay_minutes)
    minutes_table = output_table(
        samples, output, "minutes", (HOUR_COLUMN, "minute_start")
    )
    late_table = output_table(samples, output, "late")
    deadline = col("sampled_at") + make_dt_interval(mins=lit(allowed_delay_minutes))
    is_late = col("received_at") > deadline
    on_time_usage = when(~is_late, col("usage"))
    agg_exprs = {
        "timely_samples": count(on_time_usage),
        "late_samples": count(when(is_late, col("usage"))),
        "invalid_samples": count_if(col("usage").isNull()),
        "usage_sum": F.sum(on_time_usage),
    }

    def process_batch(batch_df: DataFrame, token: str) -> None:
        late_table.append(batch_df.where(metrics.is_valid_sample() & is_late), token)
        minute_totals_df = (
            batch_df.withColumn("usage", metrics.memory_usage_percent())
            .groupBy(metrics.tumbling_window(1)["start"].alias("minute_start"))
            .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
            .withColumn(HOUR_COLUMN, epoch_hour(col("minute_start")))
        )
        derived_columns = {"avg_usage": try_divide("usage_sum", "timely_samples")}
        merge_aggregates(
            minutes_table,
            minute_totals_df,
            dict.fromkeys(agg_exprs, F.sum),
            token,
            derived_columns,
        )

    run_batches(samples, output, process_batch, every)
    return minutes_table.read().drop(HOUR_COLUMN, "usage_sum")


def track_hourly_percentiles(
    samples: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Maintain an hourly fleet-wide usage ``histogram`` and return its median and 95th percentile.

    Usage has 101 possible values, so the state is at most 101 counters per hour for a fleet of
    any size. That fits in Spark's built-in state store, and the percentiles are exact.
    """
    histogram_table = output_table(
        samples, output, "histogram", ("hour_start", "usage")
    )
    counts_df = (
        metrics.get_valid_usage_samples(samples)
        .groupBy(metrics.tumbling_window(60)["start"].alias("hour_start"), "usage")
        .agg(count("*").alias("samples"))
    )
    # No idempotency token: Spark requires a replayed batch to be consumed, and its totals are
    # the same anyway.
    run_batches(
        counts_df,
        output,
        lambda batch_df, _: histogram_table.upsert(batch_df),
        every,
        "update",
    )
    return metrics.compute_histogram_percentiles(
        histogram_table.read(), ["hour_start"], {"p50": 50, "p95": 95}
    )


def _metric_table(samples: DataFrame, output: str) -> StoredTable:
    return output_table(samples, output, "metric", (HOUR_COLUMN, *_PERIOD_KEY))


def _merge_metric_batch(
    metric_table: StoredTable, batch_df: DataFrame, period_minutes: int, token: str
) -> DataFrame:
    """Merge a batch into the metric table and return the updated periods."""
    periods_df = metrics.aggregate_usage_by_period(batch_df, period_minutes)
    periods_df = periods_df.withColumn(HOUR_COLUMN, epoch_hour(col("period_start")))
    merge_functions = {"samples": F.sum, "usage_sum": F.sum, "max_usage": F.max}
    derived_columns = {
        "avg_usage": metrics.average_usage(),
        **metrics.metric_metadata_columns(),
    }
    return merge_aggregates(
        metric_table, periods_df, merge_functions, token, derived_columns
    )


def _recompute_state_changes(
    metric_table: StoredTable,
    stored_changes_df: DataFrame,
    replay_bounds_df: DataFrame,
    threshold: float,
    in_a_row: int,
) -> DataFrame:
    """Replay each instance from its earliest updated minute, starting in its state at that time."""
    is_before_replay = col("minute_start") < col("since")
    initial_state_df = (
        stored_changes_df.where(is_before_replay)
        .groupBy("instance_id")
        .agg(max_by("new_state", "minute_start").alias("opening"))
    )
    states_df = (
        metrics.compute_sustained_alarm_states(
            _minutes_to_replay(metric_table, replay_bounds_df, in_a_row),
            threshold,
            in_a_row,
        )
        .where(col("period_start") >= col("since"))
        .join(initial_state_df, "instance_id", "left")
    )
    changes_df = metrics.find_state_transitions(
        states_df, coalesce("opening", lit(metrics.OK))
    )
    tombstones_df = stored_changes_df.where(~is_before_replay).select(
        *_CHANGE_KEY, lit(None)
    )
    return (
        changes_df.union(tombstones_df)
        .groupBy(*_CHANGE_KEY)
        .agg(F.max("new_state").alias("new_state"))
    )


def _get_last_state_changes(
    history_table: StoredTable, replay_bounds_df: DataFrame
) -> DataFrame:
    """Return each instance's last transition, or its full history if the replay includes that one."""
    columns = (*_CHANGE_KEY, "new_state", "since")
    is_in_order = col("minute_start") < col("since")
    out_of_order_df = replay_bounds_df.where(~is_in_order).select(
        "instance_id", "since"
    )
    history_df = (
        history_table.lookup(out_of_order_df, ["instance_id"])
        .dropna()
        .join(out_of_order_df, "instance_id")
    )
    return (
        replay_bounds_df.where(is_in_order)
        .select(*columns)
        .union(history_df.select(*columns))
    )


def _minutes_to_replay(
    metric_table: StoredTable, replay_bounds_df: DataFrame, in_a_row: int
) -> DataFrame:
    """Read the per-minute metrics to replay for each instance, including the lookback window.

    The IDs of the instances that lag furthest are pushed down to the scan, so their late samples
    do not force a read of the whole fleet's history.
    """
    lookback_start = epoch_minute(col("since")) - (in_a_row - 1)
    start_hours_df = replay_bounds_df.select(
        floor(lookback_start / 60).alias(HOUR_COLUMN), "instance_id"
    )
    earliest_starts = start_hours_df.orderBy(HOUR_COLUMN).take(MAX_PUSHDOWN_VALUES)
    first_hour, fleet_start_hour = (
        (earliest_starts[0][HOUR_COLUMN], earliest_starts[-1][HOUR_COLUMN])
        if earliest_starts
        else (0, 0)
    )
    lagging_ids = [
        instance_id
        for hour, instance_id in earliest_starts
        if hour < fleet_start_hour or len(earliest_starts) < MAX_PUSHDOWN_VALUES
    ]
    predicate = equals_any(col("instance_id"), lagging_ids)
    if len(lagging_ids) < len(earliest_starts):
        predicate |= col(HOUR_COLUMN) >= fleet_start_hour
    last_hour = replay_bounds_df.agg(F.max("last_hour")).first()[0] or 0
    return (
        metric_table.read_parts(range(first_hour, last_hour + 1), predicate)
        .join(replay_bounds_df.select("instance_id", "since"), "instance_id")
        .where(epoch_minute(col("period_start")) >= lookback_start)
    )
