"""Tests for the command-line interface. Clients and phone numbers are synthetic test data."""

import base64
import json
import subprocess
import sys
from datetime import date
from pathlib import Path

import pytest

from stowline import cli
from stowline.cli.commands import COMMANDS
from stowline.plans import shop_sql, streams_sql
from tests.support import (
    PRODUCT_HEADER,
    assert_matches_sql,
    write_order_line_file,
    collect_sorted_rows,
    write_file,
)


@pytest.fixture
def run(spark):
    def run_command(command, **options):
        argv = [command, "--show", "0"]
        for option, value in options.items():
            argv += [
                f"--{option}",
                *map(str, value if isinstance(value, list) else [value]),
            ]
        return cli.run(spark, cli.build_parser().parse_args(argv))

    return run_command


def test_job_runs_as_subprocess(tmp_path):
    write_file(tmp_path / "in" / "products.csv", f"{PRODUCT_HEADER}\n1,Tea,,,,,,,,0\n")
    write_order_line_file(tmp_path / "in" / "orders_details.csv", "10,1,1,6,0")
    path_args = ["--data_source", tmp_path / "in", "--output_uri", tmp_path / "out"]
    result = subprocess.run(
        [
            sys.executable,
            "-m",
            "stowline",
            "top-products",
            "--job_name",
            "nightly",
            *path_args,
        ],
        cwd=Path(cli.__file__).parents[2],
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode == 0, result.stderr
    assert "Tea" in result.stdout and "nightly succeeded" in result.stderr
    (report,) = (tmp_path / "out").glob("*.csv")
    assert report.read_text() == "productid,productname,total_units_sold\n1,Tea,6\n"


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    assert f"stowline {name}" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("words", "complaint"),
    [
        (["top-products"], "required: --data_source, --output_uri"),
        (["ingest-records", "--input", "in"], "required: --output"),
        (
            ["store-scan", "--store_path", "s", "--where", "size = Small"],
            "expected a condition",
        ),
        (["report", "--data_dir", "d", "--name", "load_table"], "invalid choice"),
    ],
)
def test_invalid_arguments_are_rejected_before_spark_starts(words, complaint, capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(words)
    assert complaint in capsys.readouterr().err


def test_report_saves_all_rows(spark, run, awkward_dir, tmp_path):
    run(
        "report",
        name="customer_locations",
        data_dir=awkward_dir,
        save_to=tmp_path / "out",
    )
    saved_df = spark.read.parquet(str(tmp_path / "out"))
    assert_matches_sql(saved_df, shop_sql.CUSTOMER_LOCATIONS, awkward_dir)


def test_sql_resolves_tables_by_name(run, awkward_dir):
    query = "SELECT orderid, lastname FROM shop_orders LEFT JOIN shop_customers USING (customerid)"
    assert_matches_sql(
        run("sql", query=query, data_dir=awkward_dir), query, awkward_dir
    )


def test_streaming_output_table_can_be_clustered_and_read(run, awkward_dir, tmp_path):
    samples_path = f"{awkward_dir}/memory_samples.parquet"
    run(
        "memory-alarm",
        input=samples_path,
        output=tmp_path,
        period_minutes=5,
        threshold=80,
    )
    superseded_df = run(
        "cluster-table", table_path=tmp_path / "alarms", cluster_by="period_start"
    )
    assert superseded_df.count() == 1
    alarms_df = run("read-table", table_path=tmp_path / "alarms")
    assert_matches_sql(alarms_df, streams_sql.ALARM_STATES, awkward_dir)
    assert collect_sorted_rows(
        run("sql", query="SELECT * FROM alarms", data_dir=tmp_path)
    ) == collect_sorted_rows(alarms_df)
    run(
        "add-primary-key",
        table_path=tmp_path / "alarms",
        key=["instance_id", "period_start"],
    )


def test_rank_products_matches_reference_sql(run, awkward_dir, tmp_path):
    input_path = f"{awkward_dir}/stream_records.parquet"
    products_path = f"{awkward_dir}/products.parquet"
    ranking_df = run(
        "rank-products", input=input_path, products_path=products_path, output=tmp_path
    )
    assert_matches_sql(ranking_df, streams_sql.STREAMED_BEST_SELLERS, awkward_dir)


def test_tables_are_registered_in_specified_database(
    run, database, awkward_dir, tmp_path
):
    write_file(tmp_path / "mon=2" / "part.csv", "2016,1,2,29\n")
    write_file(tmp_path / "shippers.csv", "shipperid,companyname\n1,Swift\n")
    run(
        "register-months",
        csv_path=tmp_path,
        database=database.name,
        table="days",
        months=2,
    )
    run("load-warehouse", data_source=tmp_path, database=database.name)
    assert collect_sorted_rows(database.table("days").read()) == [(2016, 1, 2, 29, 2)]
    assert collect_sorted_rows(database.table("shippers").read()) == [
        (1, "Swift", None)
    ]

    with pytest.raises(ValueError, match="other columns"):
        run("build-shop", data_dir=awkward_dir, database=database.name)


def test_ingest_records_accepts_json_lines(run, tmp_path):
    record = {"sequence_number": 1, "stream_name": "probes", "partition_key": "123"}
    record |= {"arrived_at": "2024-03-04T20:00:00", "data": "aGVsbG8="}
    input_dir = Path(
        write_file(tmp_path / "in" / "puts.json", f"{json.dumps(record)}\n" * 2)
    ).parent
    ingested_df = run(
        "ingest-records", input=input_dir, input_format="json", output=tmp_path / "out"
    )
    assert collect_sorted_rows(ingested_df.select("partition_key", "payload_text")) == [
        ("123", "hello")
    ]


@pytest.mark.parametrize(
    ("options", "note"), [({}, "ring 030-5550199"), ({"sensitivity": "HIGH"}, "ring #")]
)
def test_redaction_by_rule_or_by_detector(run, tmp_path, options, note):
    lines = [f"030-55501{n:02},054{n:02}-043,ring 030-5550199" for n in range(40)]
    input_path = write_file(
        tmp_path / "in.csv", "\n".join(["phone,postalcode,note", *lines])
    )
    redacted_df = run(
        "redact",
        input_path=input_path,
        output_path=tmp_path / "out",
        mask="#",
        **options,
    )
    expected = [("#", f"054{n:02}-043", note) for n in range(40)]
    assert [row[:3] for row in collect_sorted_rows(redacted_df)] == expected


def test_all_redaction_jobs_apply_same_policy(run, sample_dir, tmp_path):
    note = "Call 030/555 01 42. Invoice 555-0143 is still open."
    detector_path = tmp_path / "detector.json"
    run(
        "train-detector",
        notes_path=f"{sample_dir}/contact_notes.parquet",
        detector_file=detector_path,
    )
    policy = {"mask": "[$1\\]", "sensitivity": "LOW", "detector": detector_path}
    csv_dir = Path(write_file(tmp_path / "files" / "a.csv", f"body\n{note}\n")).parent
    record = {"sequence_number": 1, "arrived_at": "2024-03-04T20:00:00"}
    record["data"] = base64.b64encode(note.encode()).decode()
    json_path = write_file(tmp_path / "feed.json", json.dumps(record))

    batch_df = run("redact", input_path=csv_dir, output_path=tmp_path / "a", **policy)
    incremental_df = run(
        "redact-new", input_path=csv_dir, output=tmp_path / "b", **policy
    )
    stream_df = run(
        "redact-records",
        input=json_path,
        input_format="json",
        output=tmp_path / "c",
        **policy,
    )
    redacted_texts = {
        batch_df.first().body,
        incremental_df.first().body,
        stream_df.first().redacted_text,
    }
    assert redacted_texts == {"Call [$1\\]. Invoice 555-0143 is still open."}


def test_reviews_are_imported_from_manifest(run, tmp_path):
    header = "num,star_rating,vine,review_date,Sentiment_grcry\r\n"
    write_file(
        tmp_path / "reviews" / "a.csv",
        header + "1,5,1 \t(Y),7/4/15,positive\r\n2,five,,,",
    )
    manifest = json.dumps({"fileLocations": [{"URIPrefixes": ["reviews/"]}]})
    path = write_file(tmp_path / "manifest.json", manifest)
    imported_df = run(
        "import-reviews", manifest_path=path, output_path=tmp_path / "out"
    )
    assert collect_sorted_rows(imported_df.select(*header.strip().split(","))) == [
        (1, 5, True, date(2015, 7, 4), "positive"),
        (2, None, None, None, None),
    ]


def test_store_write_scan_and_query(run, tmp_path):
    def write_request_file(name, *rows):
        items = [
            {"clientid": {"S": client_id}, "created": {"S": created}, "size": size}
            for client_id, created, size in rows
        ]
        body = {"mystore": [{"PutRequest": {"Item": item}} for item in items]}
        return write_file(tmp_path / name, json.dumps(body, indent=2))

    def run_and_get_keys(command, **options):
        result_df = run(command, store_path=tmp_path / "store", **options)
        return [
            "".join(key)
            for key in collect_sorted_rows(result_df.select("clientid", "created"))
        ]

    first_file = write_request_file(
        "first.json", ("a", "1", {"N": "9"}), ("a", "2", {"S": "12"})
    )
    write_request_file("later/1.json", ("b", "1", {"N": "12"}))
    last_file = write_request_file(
        "later/2.json", ("a", "1", {"N": "12.0"}), ("b", "1", {"N": "100"})
    )
    assert run_and_get_keys("store-write", request_files=first_file) == ["a1", "a2"]
    assert run_and_get_keys(
        "store-write", request_files=[first_file, Path(last_file).parent]
    ) == ["a1", "a2", "b1"]
    assert run_and_get_keys("store-scan", where="size = 12") == ["a1"]
    assert run_and_get_keys("store-scan", where="size>=12.5", attributes="colour") == [
        "b1"
    ]
    assert run_and_get_keys("store-scan", where="size = '12'") == ["a2"]
    assert run_and_get_keys("store-scan", page_size=1, after=["a", "1"]) == ["a2"]
    assert len(run_and_get_keys("store-scan", max_items=1)) == 1
    assert run_and_get_keys("store-query", clientid="a") == ["a1", "a2"]
