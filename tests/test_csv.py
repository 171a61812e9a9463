"""Tests for reading and writing CSV files and loading them from manifests."""

import gzip
import itertools
import json
import random

import pytest

from stowline.sources import headers
from stowline.sources.delimited import (
    MALFORMED,
    CsvFormat,
    read_written_csv,
    read_csv,
    read_csv_by_header,
    write_csv,
)
from stowline.sources.manifest import load_manifest, read_manifest_files
from tests.awkward_tables import TEXTS
from tests.support import (
    assert_same_rows,
    make_df,
    largest_partition_share,
    collect_sorted_rows,
    settings,
    write_file,
)


@pytest.mark.parametrize(
    "csv_format", [CsvFormat(), CsvFormat(delimiter="\t", quote="'", header=False)]
)
def test_edge_case_strings_round_trip(spark, tmp_path, csv_format):
    rows = list(itertools.product(TEXTS, repeat=2))
    schema = "a string, b string"
    path = str(tmp_path / "out")
    write_csv(make_df(spark, schema, rows), path, csv_format=csv_format)
    empty_as_null = [(a or None, b or None) for a, b in rows]
    assert_same_rows(read_csv(spark, path, schema, csv_format), empty_as_null)
    assert_same_rows(read_written_csv(spark, path, schema, csv_format), empty_as_null)


def test_reads_shards_recursively(spark, tmp_path):
    write_file(tmp_path / "lines.csv.1", "id,qty\n1,007\n1,007")
    write_file(tmp_path / "late" / "lines.csv.2", "id,qty\r\n2,\r\n")
    write_file(tmp_path / "lines.csv.3", "id,qty")
    rows = collect_sorted_rows(
        read_csv(spark, str(tmp_path), "id int, qty string", source_file="file")
    )
    actual = [(row_id, qty, path.rpartition("/")[2]) for row_id, qty, path in rows]
    assert actual == [
        (1, "007", "lines.csv.1"),
        (1, "007", "lines.csv.1"),
        (2, None, "lines.csv.2"),
    ]


def test_positional_read_fails_on_swapped_columns(spark, tmp_path):
    path = write_file(tmp_path / "lines.csv", "qty,id\n5,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, path, "id int, qty string").collect()


@pytest.mark.parametrize("multi_line", [False, True])
@pytest.mark.parametrize("count", [200, 60_000], ids=["small", "over 8 MiB"])
def test_parsing_is_consistent_across_file_sizes(spark, tmp_path, multi_line, count):
    rng = random.Random(count)
    raw_to_parsed = {
        "plain": "plain",
        "a\rb": "a\rb",
        '"say ""a, b"""': 'say "a, b"',
        '"cr\r"': "cr\r",
        "": None,
    }
    raw_to_parsed |= {"x" * 1500: "x" * 1500, '5" nail': '5" nail'}
    raw_to_parsed |= {'"two\r\n\nlines"': "two\r\n\nlines"} if multi_line else {}
    raw_notes = [rng.choice(list(raw_to_parsed)) for _ in range(count)]
    line_endings = ["\n", "\r\n", "\n\n", "\r\n  \r\n", "\n\r\n"]
    body = "".join(
        f"{row_id},{note}{rng.choice(line_endings)}"
        for row_id, note in enumerate(raw_notes)
    )
    path = write_file(tmp_path / "notes.csv", "id,note\r\n" + body)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(len(body) // 10)}):
        df = read_csv(
            spark, path, "id int, note string", CsvFormat(multi_line=multi_line)
        )
        assert collect_sorted_rows(df) == [
            (row_id, raw_to_parsed[note]) for row_id, note in enumerate(raw_notes)
        ]
        assert multi_line or largest_partition_share(df) < 0.5


@pytest.mark.parametrize("multi_line", [False, True])
@pytest.mark.parametrize("broken", ["2", "2,b,c", '2,"b', '2,"b"c', '"2,b'])
def test_malformed_record_raises_unless_keep_malformed_is_set(
    spark, tmp_path, multi_line, broken
):
    path = write_file(tmp_path / "a.csv", f'id,note\n1,a\n{broken}\r\n3,c\n4,"d"\n5,e')
    csv_format = CsvFormat(multi_line=multi_line)
    with pytest.raises(Exception, match="a.csv has a malformed record"):
        read_csv(spark, path, "id int, note string", csv_format).count()
    df, _ = read_csv_by_header(spark, path, csv_format=csv_format, keep_malformed=True)
    assert collect_sorted_rows(df.select("note", MALFORMED)) == [
        (None, broken),
        *((note, None) for note in "acde"),
    ]


@pytest.mark.parametrize(
    "few_files", [32, 0], ids=["fetched directly", "read by tasks"]
)
def test_columns_are_matched_by_per_file_header(
    spark, tmp_path, monkeypatch, few_files
):
    monkeypatch.setattr(headers, "FEW_FILES", few_files)
    write_file(tmp_path / "a.csv", "customerid,city,fax\n01,Graz,none\n")
    write_file(
        tmp_path / "b [50%+].csv", '\ufeffCity,Customer_ID\r\n"Bad\r\nIschl",02\r\n'
    )
    write_file(tmp_path / "deep" / "c.csv", "\ncustomer_id\n03")
    write_file(tmp_path / "empty.csv", "")
    (tmp_path / "d.csv.gz").write_bytes(
        gzip.compress(b"customerid,city,fax\n04,Linz,\n")
    )

    columns = ["customer_id", "city"]
    df, layouts = read_csv_by_header(spark, str(tmp_path), columns)

    assert collect_sorted_rows(df) == [
        ("01", "Graz"),
        ("02", "Bad\r\nIschl"),
        ("03", None),
        ("04", "Linz"),
    ]
    report = [
        (len(layout.files), layout.surplus(columns), layout.missing(columns))
        for layout in layouts
    ]
    assert report == [(2, ["fax"], []), (1, [], []), (1, [], ["city"])]


def test_reads_all_columns_by_default(spark, tmp_path):
    write_file(tmp_path / "a.csv", "id,tel.home\n1,a\n")
    write_file(tmp_path / "b.csv", "note\nb\n")
    df, _ = read_csv_by_header(spark, str(tmp_path))
    assert df.columns == ["id", "tel.home", "note"]
    assert collect_sorted_rows(df) == [(None, None, "b"), ("1", "a", None)]


@pytest.mark.parametrize("header", ["unit_price,unitprice", "id,,name"])
def test_ambiguous_header_is_rejected(spark, tmp_path, header):
    with pytest.raises(ValueError, match="empty or repeated"):
        read_csv_by_header(spark, write_file(tmp_path / "a.csv", header + "\n"))


def read_manifest_rows(spark, folder, prefixes, **upload_settings):
    document = {"fileLocations": [{"URIPrefixes": prefixes}]}
    document["globalUploadSettings"] = upload_settings
    manifest = load_manifest(
        spark, write_file(folder / "manifest.json", json.dumps(document))
    )
    return collect_sorted_rows(read_manifest_files(spark, manifest, ["id", "text"]))


@pytest.mark.parametrize(
    ("prefixes", "ids"),
    [
        (["reviews/"], ["0", "1"]),
        (["reviews"], ["0", "1", "2"]),
        (["reviews/", "reviews/late/", "reviews/", "nowhere/"], ["0", "1"]),
        (["nowhere/"], []),
    ],
)
def test_manifest_reads_each_matching_file_once(spark, tmp_path, prefixes, ids):
    for row_id, folder in enumerate(
        ["reviews", "reviews/late", "reviews-old", "old/reviews"]
    ):
        write_file(tmp_path / folder / "part.csv", f"text,id\r\nx,{row_id}\r\n")
    assert read_manifest_rows(spark, tmp_path, prefixes) == [
        (row_id, "x") for row_id in ids
    ]


def test_manifest_skips_only_marker_and_temporary_files(spark, tmp_path):
    paths = [
        "a.csv",
        "_late/b.csv",
        "x y/.old/_deep/c.csv",
        "_temporary/0/d.csv",
        "_SUCCESS",
    ]
    for row_id, path in enumerate(paths):
        write_file(tmp_path / "reviews" / path, f"id,text\n{row_id},x\n")
    assert read_manifest_rows(spark, tmp_path, ["reviews/"]) == [
        ("0", "x"),
        ("1", "x"),
        ("2", "x"),
    ]

    write_file(tmp_path / "reviews" / "_c.csv", "id,text\n9,x\n")
    with pytest.raises(ValueError, match="_c.csv cannot be read"):
        read_manifest_rows(spark, tmp_path, ["reviews/"])


def test_manifest_sets_csv_format(spark, tmp_path):
    write_file(tmp_path / "in" / "part.txt", "1;'a;\"b'\n")
    upload_settings = {
        "delimiter": ";",
        "textqualifier": "'",
        "containsHeader": "false",
    }
    assert read_manifest_rows(
        spark, tmp_path, [f"file:{tmp_path}/in/"], **upload_settings
    ) == [("1", 'a;"b')]


@pytest.mark.parametrize(
    ("prefixes", "chosen", "complaint"),
    [
        ([], {}, "URIPrefixes"),
        (["in/"], {"format": "XLSX"}, "format"),
        (["in/"], {"containsHeader": "yes"}, "containsHeader"),
    ],
)
def test_invalid_manifest_is_rejected(spark, tmp_path, prefixes, chosen, complaint):
    with pytest.raises(ValueError, match=complaint):
        read_manifest_rows(spark, tmp_path, prefixes, **chosen)
