"""Tests that streaming results are independent of arrival order, batching and restarts.

The customers and phone numbers in this file are synthetic test data.
"""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stowline.plans import streams, streams_sql
from stowline.schemas import feeds
from stowline.sources import stored_table
from stowline.sources.stored_table import StoredTable
from stowline.streaming.deliveries import redact_new_files, total_product_units
from stowline.streaming.memory import publish_metric
from stowline.streaming.runner import stream_files
from tests.crashes import crash_at_write
from tests.support import (
    assert_hot_keys,
    assert_matches_sql,
    get_compression_codecs,
    write_order_line_file,
    list_parquet_files,
    collect_sorted_rows,
    run_checks_concurrently,
    write_file,
)

RECORDS = "stream_records"
SAMPLES = "memory_samples"
NOON = datetime(2024, 3, 4, 12)

JOBS = [
    (streams.stream_record_ingest, RECORDS, streams_sql.DECODED_RECORDS),
    (streams.stream_key_order, RECORDS, streams_sql.POSITIONS_BY_KEY),
    (streams.stream_minute_throughput, RECORDS, streams_sql.MINUTE_THROUGHPUT),
    (streams.stream_retry_dedup, RECORDS, streams_sql.DEDUPLICATED_PUTS),
    (streams.stream_phone_redaction, RECORDS, streams_sql.REDACTED_RECORDS),
    (streams.stream_top_products, RECORDS, streams_sql.STREAMED_BEST_SELLERS),
    (streams.store_stream_upsert, "store_batches", streams_sql.ITEMS_WITH_LATEST_PUT),
    (streams.memory_minute_metric, SAMPLES, streams_sql.MINUTE_METRIC),
    (streams.memory_alarm_stream, SAMPLES, streams_sql.ALARM_STATES),
    (streams.memory_alarm_transitions, SAMPLES, streams_sql.ALARM_TRANSITIONS),
    (streams.memory_reporting_gaps, SAMPLES, streams_sql.REPORTING_GAPS),
    (streams.memory_late_sample_routing, SAMPLES, streams_sql.TIMELY_MINUTE_METRIC),
    (streams.memory_hourly_percentiles_approx, SAMPLES, streams_sql.HOURLY_PERCENTILES),
]


class StreamHarness:
    """Run a streaming job over incrementally added input files and access its output tables."""

    def __init__(self, spark, folder, reference_dir):
        self.spark, self.like = spark, Path(reference_dir)
        self.data_dir = folder / "data"
        self.output = folder / "output"
        self.deliver("products", self.original("products"))

    def original(self, table):
        return pq.read_table(self.like / f"{table}.parquet").to_pylist()

    def deliver(self, table, rows):
        folder = self.data_dir / f"{table}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        schema = pq.read_schema(self.like / f"{table}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / "_incomplete")
        (folder / "_incomplete").rename(
            folder / f"{len(list(folder.iterdir()))}.parquet"
        )

    def deliver_usage(self, usage_by_minute, delay=timedelta(), machine="vm"):
        usage_by_ts = {
            NOON + timedelta(minutes=n): usage for n, usage in usage_by_minute.items()
        }
        rows = [
            {
                "sampled_at": ts,
                "received_at": ts + delay,
                "mem_available": 1000 - 10 * usage - 5,
            }
            for ts, usage in usage_by_ts.items()
        ]
        self.deliver(
            SAMPLES,
            [{"instance_id": machine, "mem_total": 1000, **row} for row in rows],
        )

    def run(self, job, **options):
        return job(self.spark, str(self.data_dir), str(self.output), **options)

    def run_and_crash(self, job, finished=True):
        with pytest.raises(StreamingQueryException, match="Crash"):
            with crash_at_write(self.output, 1, finished):
                self.run(job)

    def table(self, name):
        return StoredTable(self.spark, self.output / name)


@pytest.fixture
def inbox(spark, tmp_path, awkward_dir):
    return StreamHarness(spark, tmp_path, awkward_dir)


def assert_recovers_from_crashes(inbox, job, feed, sql):
    rows = inbox.original(feed)
    random.Random(6).shuffle(rows)
    batch_1, batch_2, batch_3, batch_4 = (rows[start::4] for start in range(4))

    inbox.deliver(feed, batch_1)
    inbox.run_and_crash(job)
    inbox.run(job)

    # Jobs that write once per batch never reach the crash on the second write.
    inbox.deliver(feed, batch_2)
    with suppress(StreamingQueryException), crash_at_write(inbox.output, 2):
        inbox.run(job)

    inbox.deliver(feed, batch_3)
    inbox.run_and_crash(job, finished=False)

    inbox.deliver(feed, batch_4)
    assert_matches_sql(inbox.run(job), sql, str(inbox.data_dir))


@pytest.fixture(scope="module")
def crashed_runs(request, spark, awkward_dir, tmp_path_factory):
    scenarios = {
        job: (
            StreamHarness(spark, tmp_path_factory.mktemp(job.__name__), awkward_dir),
            job,
            feed,
            sql,
        )
        for job, feed, sql in JOBS
    }
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(stored_table, "FOLDERS_PER_MERGE", 2)
        return run_checks_concurrently(
            request, "job", lambda job: assert_recovers_from_crashes(*scenarios[job])
        )


@pytest.mark.parametrize("job", [job for job, _, _ in JOBS])
def test_output_matches_sql_after_out_of_order_input_and_crashes(crashed_runs, job):
    crashed_runs[job].result()


def test_detects_hot_keys_when_cardinality_exceeds_sketch_capacity(inbox):
    recurring_keys = ["steady"] * 125 + ["lukewarm"] * 55
    batches = [
        [f"{n}-{key}" for key in range(11_000)] + recurring_keys for n in range(3)
    ]
    batches[0] += ["burst"] * 400
    for keys in batches:
        inbox.deliver(RECORDS, [{"partition_key": key} for key in keys])
        inbox.run_and_crash(streams.stream_hot_keys_approx)
    hot_keys_df = inbox.run(streams.stream_hot_keys_approx)
    assert [key for key, _ in collect_sorted_rows(hot_keys_df)] == ["burst", "steady"]
    assert_hot_keys(hot_keys_df, [key for keys in batches for key in keys])


def test_ingest_stores_decoded_payload_if_valid_and_raw_data_if_invalid(inbox):
    envelope = {"stream_name": "probes", "partition_key": "1", "arrived_at": NOON}
    records = [
        {"sequence_number": n, "data": data}
        for n, data in enumerate(["aGk=", "//4=", "a"])
    ]
    inbox.deliver(RECORDS, [envelope | record for record in records])
    inbox.run(streams.stream_record_ingest)
    stored = collect_sorted_rows(
        inbox.table("records").read().select("status", "payload", "raw_data")
    )
    assert stored == [
        ("binary", b"\xff\xfe", None),
        ("invalid", None, "a"),
        ("text", b"hi", None),
    ]


def test_redacted_output_excludes_raw_payload(inbox):
    inbox.deliver(RECORDS, inbox.original(RECORDS))
    inbox.run(streams.stream_phone_redaction)
    stored = pq.read_table(list_parquet_files(inbox.output))
    assert "data" not in stored.column_names and "555-0142" not in str(
        stored.to_pylist()
    )
    assert get_compression_codecs(inbox.output) == {"SNAPPY"}


def test_batch_is_written_sorted_by_key_and_sequence_number(inbox, large_table_plans):
    inbox.deliver(RECORDS, inbox.original(RECORDS))
    inbox.run(streams.stream_key_order)
    sort_columns = ["stream_name", "partition_key", "sequence_number"]
    stored = pq.read_table(
        list_parquet_files(inbox.output), columns=sort_columns
    ).to_pylist()
    assert stored == sorted(stored, key=lambda record: tuple(record.values()))


def test_late_samples_update_alarm_history(inbox):
    def ingest_and_get_transitions(usage_by_minute):
        inbox.deliver_usage(usage_by_minute)
        history = collect_sorted_rows(inbox.run(streams.memory_alarm_transitions))
        return [
            ((ts - NOON) // timedelta(minutes=1), state) for _, ts, state in history
        ]

    assert ingest_and_get_transitions({58: 90, 59: 90, 61: 90, 62: 90, 300: 10}) == []
    assert ingest_and_get_transitions({60: 90}) == [(60, "ALARM"), (300, "OK")]
    assert ingest_and_get_transitions({100: 10}) == [(60, "ALARM"), (100, "OK")]
    assert ingest_and_get_transitions({58: 10}) == [(61, "ALARM"), (100, "OK")]
    assert ingest_and_get_transitions({60: 70}) == []


def test_late_samples_do_not_update_announced_periods(inbox):
    def ingest_and_get_announcements(usage_by_minute):
        inbox.deliver_usage(usage_by_minute)
        announcements = collect_sorted_rows(
            inbox.run(streams.memory_alarm_announcements, flush=False)
        )
        return [(ts.minute, mean, state) for _, ts, _, mean, state in announcements]

    assert ingest_and_get_announcements({0: 90, 14: 10}) == []
    assert ingest_and_get_announcements({1: 80, 15: 10}) == [(0, 85, "ALARM")]
    assert ingest_and_get_announcements({2: 0, 25: 10}) == [
        (0, 85, "ALARM"),
        (10, 10, "OK"),
    ]


def test_clock_skew_does_not_suppress_alarms_and_excluded_samples_are_recorded(inbox):
    announce = partial(streams.memory_alarm_announcements, flush=False)
    inbox.deliver_usage(dict.fromkeys(range(20), 99))
    inbox.deliver_usage({1440: 10}, delay=timedelta(days=-1), machine="fast")
    for write_number in (2, 2):
        with pytest.raises(StreamingQueryException), crash_at_write(
            inbox.output, write_number
        ):
            inbox.run(announce)
    assert inbox.run(announce).count() == 1

    inbox.deliver_usage(dict.fromkeys([3, *range(20, 105)], 99) | {105: 200})
    announcements = collect_sorted_rows(
        inbox.run(streams.memory_alarm_announcements).drop("period_start")
    )
    assert announcements == [("vm", 5, 99, "ALARM")] * 21
    excluded = collect_sorted_rows(
        inbox.table("left_out").read().select("instance_id", "reason")
    )
    assert excluded == [("fast", "ahead"), ("vm", "invalid"), ("vm", "late")]


def test_alarm_job_publishes_metric_and_rejects_config_changes(inbox):
    inbox.deliver_usage({0: 50, 20: 71})
    alarms_df = inbox.run(streams.memory_alarm_stream, period_minutes=30, threshold=60)
    assert collect_sorted_rows(alarms_df) == [("vm", NOON, 2, 60.5, "ALARM")]
    metric_df = (
        inbox.table("metric")
        .read()
        .select("namespace", "metric_name", "unit", "max_usage")
    )
    assert collect_sorted_rows(metric_df) == [
        ("Custom/Memory", "MemUsage", "Percent", 71)
    ]
    with pytest.raises(ValueError, match="new folder"):
        inbox.run(streams.memory_alarm_stream, period_minutes=5, threshold=60)


def test_routes_late_samples_to_late_table_unchanged(inbox):
    inbox.deliver_usage({0: 40}, delay=timedelta(minutes=10))
    inbox.deliver_usage({0: 90}, delay=timedelta(minutes=11))
    assert collect_sorted_rows(inbox.run(streams.memory_late_sample_routing)) == [
        (NOON, 1, 1, 0, 40)
    ]
    late_sample = ("vm", NOON, NOON + timedelta(minutes=11), 1000, 95)
    assert collect_sorted_rows(inbox.table("late").read()) == [late_sample]


def test_job_with_trigger_interval_keeps_running(spark, inbox):
    metric_table = inbox.table("metric")

    def wait_for_rows(min_rows):
        deadline = time.monotonic() + 120
        while not metric_table.exists() or metric_table.read().count() < min_rows:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    inbox.deliver_usage({0: 40})
    samples_df = stream_files(
        spark, f"{inbox.data_dir}/{SAMPLES}.parquet", feeds.MEMORY_SAMPLES_SCHEMA
    )
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            publish_metric, samples_df, str(inbox.output), every="200 milliseconds"
        )
        try:
            wait_for_rows(1)
            inbox.deliver_usage({1: 50})
            wait_for_rows(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert future.result().count() == 2


def test_redacts_each_file_exactly_once_despite_crashes(spark, tmp_path):
    def run():
        output_df = redact_new_files(spark, str(tmp_path / "in"), str(tmp_path / "out"))
        return collect_sorted_rows(output_df.select("id", "tel"))

    write_file(tmp_path / "in" / "a.csv", "id,tel\nA,555-0142\nA,555-0142\n")
    assert run() == run() == [("A", "******")] * 2

    write_file(tmp_path / "in" / "late" / "b.csv", "id,tel\nB,none\n")
    for write_number, finished in (2, False), (1, True):
        crash = crash_at_write(tmp_path / "out", write_number, finished)
        with pytest.raises(StreamingQueryException), crash:
            run()
    assert run() == [("A", "******"), ("A", "******"), ("B", "none")]


def test_malformed_files_do_not_block_later_batches(spark, tmp_path):
    def run():
        return collect_sorted_rows(
            redact_new_files(
                spark, str(tmp_path / "in"), str(tmp_path / "out"), mask="#"
            )
        )

    write_file(tmp_path / "in" / "no-header.csv", "\n")
    with pytest.raises(FileNotFoundError, match="no table"):
        run()
    write_file(tmp_path / "in" / "a.csv", "id,tel\nA,none\n")
    run()
    write_file(tmp_path / "in" / "b.csv", "TEL,id\r\n555-0142,B\nC,555-0143,surplus\n")
    write_file(tmp_path / "in" / "c.csv", "id,id\nD,555-0144\n")
    assert [row[:2] for row in run()] == [("A", "none"), ("B", "#")]
    rejected_df = StoredTable(spark, tmp_path / "out" / "rejected").read()
    assert collect_sorted_rows(rejected_df) == [("C,#-#,surplus",), ("D,#-#",)]
    with pytest.raises(ValueError, match="new folder"):
        redact_new_files(
            spark, str(tmp_path / "in"), str(tmp_path / "out"), mask="other"
        )


def test_counts_each_order_line_file_exactly_once(spark, tmp_path):
    def run():
        return collect_sorted_rows(
            total_product_units(spark, str(tmp_path / "in"), str(tmp_path / "out"))
        )

    lines = "1,7,1,5,0", "1,7,1,5,0", "2,8,1,x,0", "3,,1,1,0"
    first_file = write_order_line_file(
        tmp_path / "in" / "monday" / "lines.csv.1", *lines
    )
    assert run() == [(7, 2, 10), (8, 1, None)]

    write_file(Path(first_file), "spoilt on purpose, to show that it is not read again")
    write_order_line_file(tmp_path / "in" / "tuesday" / "lines.csv.1", *lines)
    write_order_line_file(
        tmp_path / "in" / "tuesday [50%]" / "lines.csv.2", "4,7,1,-3,0", "4,8,1,2,0"
    )
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="Crash"):
            with crash_at_write(tmp_path / "out", 1):
                run()
    assert run() == [(7, 3, 7), (8, 2, 2)]
    applied_df = (
        StoredTable(spark, tmp_path / "out" / "applied").read().select("file_name")
    )
    assert collect_sorted_rows(applied_df) == [("lines.csv.1",), ("lines.csv.2",)]
