"""Tests for column expressions against known values and Python reference implementations.

The phone numbers and malformed payloads are synthetic test data.
"""

import base64
import random
import re
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, struct

from stowline.functions import phones
from stowline.functions.attributes import (
    ITEM_TYPE,
    compare_attribute,
    project_attributes,
)
from stowline.functions.cells import leading_flag, parse_cell
from stowline.functions.clock import (
    epoch_minute,
    epoch_minute_to_timestamp,
    slashed_date,
    unpadded_utc_time,
)
from stowline.functions.money import apply_discount
from stowline.functions.payloads import decode_base64, utf8_text
from stowline.operators.metrics import tumbling_window, memory_usage_percent
from tests.awkward_tables import PHONE_LIKE
from tests.support import make_df


def evaluate(spark, column_fn, values, data_type="string"):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(df.select("value", column_fn(col("value"))).collect())


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            "smallint",
            {"007": 7, " 12 ": 12, "-32768": -32768},
            [None, "", "32768", "2.5", "1e2", "+5", "12\n", "\t3", "٣"],
        ),
        (
            "decimal(4,2)",
            {"0.05": Decimal("0.05"), "-99.9": Decimal("-99.90"), "1": Decimal(1)},
            ["100", "0.005", ".5", "5.", "5%", "1,5", "NaN"],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-9", "2024", "2024-02-09T10:00"],
        ),
    ],
)
def test_parse_cell_parses_strictly_or_returns_null(
    spark, data_type, readable, unreadable
):
    expected = readable | dict.fromkeys(unreadable)
    assert (
        evaluate(spark, lambda cell: parse_cell(cell, data_type), expected) == expected
    )


def test_parse_cell_rejects_unsupported_type(spark):
    with pytest.raises(ValueError, match="double"):
        parse_cell(col("cell"), "double")


def test_leading_flag_parses_first_character(spark):
    expected = {
        "1 \t(Y)": True,
        "0 \t(N)": False,
        " 1": None,
        "Y": None,
        "": None,
        None: None,
    }
    assert evaluate(spark, leading_flag, expected) == expected


def test_slashed_date_maps_two_digit_years_to_2000s(spark):
    expected = {"7/4/15": date(2015, 7, 4), "02/29/16": date(2016, 2, 29)}
    expected |= {
        "1/1/99": date(2099, 1, 1),
        "2/29/15": None,
        "13/1/15": None,
        "1/1/2015": None,
    }
    assert evaluate(spark, slashed_date, expected) == expected


def test_parses_timestamps_without_zero_padding(spark):
    expected = dict.fromkeys(
        ["2020-07-4T9:05Z", "2020-7-04T09:05Z"], datetime(2020, 7, 4, 9, 5)
    )
    expected |= dict.fromkeys(
        ["2020-02-30T1:00Z", "2020-1-1T24:00Z", "2020-1-1T1:5Z", "soon"]
    )
    assert evaluate(spark, unpadded_utc_time, expected) == expected


def test_epoch_minute_ignores_dst_transitions(spark):
    timestamps = [datetime(2024, 3, 10, 2, 30, 59), datetime(1969, 12, 31, 23, 59, 1)]
    truncated = evaluate(
        spark,
        lambda ts: epoch_minute_to_timestamp(epoch_minute(ts)),
        timestamps,
        "timestamp_ntz",
    )
    assert truncated == {ts: ts.replace(second=0) for ts in timestamps}


@pytest.mark.parametrize("minutes", [0, 7, 90])
def test_tumbling_window_requires_hour_aligned_period(spark, minutes):
    with pytest.raises(ValueError, match="period"):
        tumbling_window(minutes)


def test_memory_usage_percent_is_truncated(spark):
    readings = [
        ("vm", 1_000_000, 710_000),
        ("vm", 3, 1),
        ("vm", 5, 0),
        ("vm", 0, 0),
        ("", 5, 1),
    ]
    samples_df = make_df(
        spark, "instance_id string, mem_total long, mem_available long", readings
    )
    assert [row[0] for row in samples_df.select(memory_usage_percent()).collect()] == [
        28,
        66,
        100,
        None,
        None,
    ]


def test_half_cents_round_away_from_zero(spark):
    expected = {
        Decimal("9.95"): Decimal("6.97"),
        Decimal("-9.95"): Decimal("-6.97"),
        None: None,
    }
    factor = Decimal("0.70")
    assert (
        evaluate(
            spark,
            lambda price: apply_discount(price, factor),
            expected,
            "decimal(10,2)",
        )
        == expected
    )


def test_base64_round_trip(spark):
    rng = random.Random(1)
    payloads = [rng.randbytes(size) for size in (*range(8), 200_000)]
    expected = {base64.b64encode(payload).decode(): payload for payload in payloads}
    expected |= {
        "QR==": b"A",
        **dict.fromkeys(["QQ", "Q===", "QQ==QQ==", "QUJD\n", "Q-_Q"]),
    }
    assert evaluate(spark, decode_base64, expected) == expected


def test_utf8_text_decodes_only_valid_utf8(spark):
    expected = {"é😀".encode(): "é😀", b"": "", b"\xff": None, b"\xed\xa0\x80": None}
    assert evaluate(spark, utf8_text, expected, "binary") == expected


def reference_redact(cell):
    digit_pattern = re.sub("[0-9]", "9", cell)
    if set(digit_pattern) <= set("9 +().-") and digit_pattern.count("9") >= 7:
        if digit_pattern not in ("99999-999", "9999-99-99"):
            return phones.MASK, 1
    return re.subn(phones.PHONE_IN_TEXT_PATTERN, phones.MASK, cell)


def test_redaction_of_random_cells_matches_python_reference(spark):
    rng = random.Random(2)
    fragments = [*PHONE_LIKE, *" +().-x\n", "1", "22", "(200)", "555-0142"]
    cells = {"".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(3000)}
    actual = evaluate(
        spark,
        lambda cell: struct(
            phones.redact_cell(cell), phones.count_phones_in_cell(cell)
        ),
        cells,
    )
    assert actual == {cell: reference_redact(cell) for cell in cells}

    redacted_cells = {redacted for redacted, _ in actual.values()}
    assert evaluate(spark, phones.redact_cell, redacted_cells) == {
        cell: cell for cell in redacted_cells
    }


def test_long_strings_are_fully_redacted(spark):
    filler, digits = "word " * 100_000, "1 " * 100_000
    expected = {filler + "at (200) 555-0142": filler + r"at$1\n", digits: r"$1\n"}
    assert (
        evaluate(spark, lambda cell: phones.redact_cell(cell, r"$1\n"), expected)
        == expected
    )


@pytest.mark.parametrize(
    ("comparison", "operand", "matching"),
    [
        ("=", 12, [0, 1]),
        (">", Decimal(12), [2]),
        ("<", 12, [3]),
        ("=", "12", [4]),
        (">", "2", [5]),
    ],
)
def test_compare_attribute_matches_only_values_of_operand_type(
    spark, comparison, operand, matching
):
    sizes = [
        {"N": "12"},
        {"N": "12.0"},
        {"N": "100"},
        {"N": "9"},
        {"S": "12"},
        {"S": "Small"},
    ]
    items = [*({"size": size} for size in sizes), {"size": {"N": "n/a"}}, {}]
    items_df = make_df(spark, f"id int, item {ITEM_TYPE}", enumerate(items))
    matched_df = items_df.where(compare_attribute("size", comparison, operand))
    assert sorted(row.id for row in matched_df.collect()) == matching


def test_projection_keeps_items_with_missing_attribute(spark):
    rows = [({"colour": {"S": "Red"}, "qty": {"N": "1"}},), ({"qty": {"N": "2"}},)]
    projected_df = make_df(spark, f"item {ITEM_TYPE}", rows).select(
        project_attributes(["colour"])
    )
    assert [row[0] for row in projected_df.collect()] == [{"colour": {"S": "Red"}}, {}]
