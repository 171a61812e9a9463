"""Tests for secret scanning. All passwords, keys and addresses in this file are fake."""

from functools import cache
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stowline.llm.guess_cost import SEGMENT_BITS, GuessEstimator, character_bits
from stowline.llm.queries import load_password_dictionary, secret_report
from stowline.llm.secret_scan import find_secrets, mask_secrets, with_secrets
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
)
from tests.support import collect_sorted_rows

HEX = "0b96a8c8d79c4a5085c91969"
FAKE_AWS_ACCESS_KEY = "AKIA" + "MADEUP23" * 2


@cache
def guesser():
    return GuessEstimator(load_password_dictionary())


def extract_secrets(text):
    return [
        (secret.kind, text[secret.start : secret.end])
        for secret in find_secrets(text, guesser())
    ]


@pytest.mark.parametrize(
    ("value", "kinds"),
    [
        ("P@ssw0rd", ["word"]),
        ("Garden1987-04-23", ["word", "date"]),
        ("xsw23edcsummer", ["walk", "word"]),
        ("k9#k9#k9#k9#horse", ["repeat", "word"]),
        ("vQ8x#Zj4", ["brute_force"]),
        ("", []),
    ],
)
def test_segments_value_into_guessable_patterns(value, kinds):
    assert [segment.kind for segment in guesser().cheapest(value)[1]] == kinds


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.sampled_from(["cat", "qwe", "1999", "aa", "Z", "#", "é", "12"]), max_size=4
    )
)
def test_guess_cost_is_minimum_over_all_segmentations(chunks):
    value = "".join(chunks)[:11]
    segments_by_start = list(guesser().parts_by_start(value))

    def compute_min_cost(start):
        if start == len(value):
            return 0
        ends = range(start + 1, len(value) + 1)
        candidates = [(end, sum(map(character_bits, value[start:end]))) for end in ends]
        candidates += [
            (segment.end, segment.bits) for segment in segments_by_start[start]
        ]
        return min(
            SEGMENT_BITS + bits + compute_min_cost(end) for end, bits in candidates
        )

    cost, best_segments = guesser().cheapest(value)
    assert (
        cost
        == pytest.approx(compute_min_cost(0))
        == sum(SEGMENT_BITS + segment.bits for segment in best_segments)
    )
    assert (
        "".join(value[segment.start : segment.end] for segment in best_segments)
        == value
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (f'API_KEY" : "{HEX}"', [("assign", HEX), ("hex", HEX)]),
        (
            f"x{FAKE_AWS_ACCESS_KEY}y {FAKE_AWS_ACCESS_KEY[:-1]} g{HEX[:-1]}",
            [("access", FAKE_AWS_ACCESS_KEY)],
        ),
        ("password=changeme token=none", [("assign", "changeme")]),
        ("paſſword=changeme to\u212aen=changeme", []),
        ("the password is vQ8x#Zj4.", [("guess", "vQ8x#Zj4")]),
        (
            "db://app:vQ8x!Zj4@host --password 'vQ8x Zj4'",
            [("guess", "vQ8x!Zj4"), ("guess", "vQ8x Zj4")],
        ),
        ("secret=abcdef!x9Zq", [("assign", "abcdef"), ("guess", "abcdef!x9Zq")]),
        (
            "The password is incorrect. pwd=${DB_PASSWORD} pwd: ************ pwd=qwertyuiop",
            [],
        ),
    ],
)
def test_flags_all_rule_matches_and_only_hard_to_guess_context_matches(text, expected):
    assert extract_secrets(text) == expected


def test_edge_case_rows_are_fully_scanned_and_masked(spark):
    long_text = f"{generate_text(1, 50_000)} \U0001f600 token={HEX}"
    long_values = (
        f"secret={'xy' * 20_000} pwd={generate_text(2, 3000).replace(' ', '!')}"
    )
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, (7, long_text), (7, long_text), (8, long_values)]
    )

    spans = collect_sorted_rows(
        with_secrets(docs_df).selectExpr("doc_id", "inline(secrets)")
    )
    trailing_span = len(long_text) - len(HEX), len(long_text)
    assert [row[:4] for row in spans[:4:2]] == [
        (7, "assign", *trailing_span),
        (7, "hex", *trailing_span),
    ]
    assert [row[:2] for row in spans[4:]] == [(8, "assign"), (8, "guess")]

    masked_rows = [(7, long_text.replace(HEX, "[SECRET]"))] * 2 + [
        (8, "secret=[SECRET] pwd=[SECRET]")
    ]
    expected = collect_sorted_rows(
        (*row, *CONFLICTING_COLUMNS) for row in EDGE_CASE_ROWS + masked_rows
    )
    assert collect_sorted_rows(mask_secrets(mask_secrets(docs_df))) == expected


def test_report_lists_full_matches_sorted_by_start_offset(spark, tmp_path):
    cases = [
        (None, ""),
        (f'\U0001f600 Token = "{HEX}"', "assign:2:35,hex:11:35"),
        (f"secret:{FAKE_AWS_ACCESS_KEY}", "assign:0:27,access:7:27"),
        (f"{HEX[:-1]}api_key=qwerty", "hex:0:24,assign:23:37"),
        (f"token: token: qwerty {FAKE_AWS_ACCESS_KEY[:-1]} {HEX[:-1]}", ""),
        ("secret=abcdef!x9Zq", "assign:0:13,guess:7:18"),
    ]
    docs_df = make_documents_df(spark, enumerate(text for text, _ in cases))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))

    expected = []
    for doc_id, (_, spans) in enumerate(cases):
        counts = map(spans.count, ("assign", "access", "hex"))
        rule_spans = spans.partition(",guess")[0]
        expected.append(
            (doc_id, *counts, sha256(rule_spans.encode()).hexdigest(), spans)
        )
    assert [
        row[:6] for row in collect_sorted_rows(secret_report(spark, str(tmp_path)))
    ] == expected


def test_handles_empty_input_and_invalid_utf8(spark):
    assert with_secrets(make_documents_df(spark, [])).collect() == []
    invalid_utf8_df = spark.sql(
        "SELECT 1 AS doc_id, string(x'FF') || ' token=changeme' AS text"
    )
    assert mask_secrets(invalid_utf8_df).first().text == "\ufffd token=[SECRET]"
