"""Tests that evaluate the phone detector on number formats and contexts unseen in training.

All phone numbers in this file are synthetic.
"""

import re

import pytest

from stowline.models.phone_detector import (
    SENSITIVITIES,
    PhoneDetector,
    build_weakly_labelled_examples,
    build_annotated_examples,
)
from stowline.operators.redaction import RedactionPolicy, redact_table
from stowline.plans import privacy
from stowline.sources.tables import load_table
from tests.support import make_df, collect_sorted_rows, read_table_rows

PHONE_TEXTS = [
    "030/555 01 42",
    "555–0142",
    "212 - 555 - 0142",
    "084\u00a0555\u00a00196",
    "０３０-５５５０１４２",
    "٠٣٠-٥٥٥٠١٤٢",
    "+39 (0)98 555 01 42",
    "0064 914 555 0121 252 77",
]
NON_PHONE_TEXTS = [
    "ISBN 978-3-16-148410-0",
    "price 1234567.89",
    "12.03.2015",
    "order number 12345678",
    "best before 2019-01-19",
    "signed in from 198.51.100.16",
]


@pytest.fixture(scope="module")
def detectors(spark, sample_dir):
    train_df = load_table(spark, sample_dir, "contact_notes").where(
        "year(written_on) < 2024"
    )
    return {
        "built in": PhoneDetector(),
        "by columns": PhoneDetector.fit(
            build_weakly_labelled_examples(
                load_table(spark, sample_dir, "trade_customers")
            )
        ),
        "by marks": PhoneDetector.fit(
            build_annotated_examples(train_df, "body", "phone_spans")
        ),
    }


def redact_notes(spark, detector, notes, sensitivity="HIGH"):
    notes_df = make_df(spark, "id int, note string", enumerate(notes))
    return [
        row[1]
        for row in collect_sorted_rows(
            redact_table(notes_df, RedactionPolicy("#", sensitivity, detector))
        )
    ]


@pytest.mark.parametrize("training", ["built in", "by columns", "by marks"])
def test_fully_masks_national_formats_and_ignores_non_phone_numbers(
    spark, detectors, training
):
    notes = [f"call us on {number}." for number in PHONE_TEXTS] + NON_PHONE_TEXTS
    notes.append("01 55 50 14 22 01 55 50 14 23")
    *redacted_notes, adjacent_numbers_note = redact_notes(
        spark, detectors[training], notes
    )
    assert redacted_notes == ["call us on #."] * len(PHONE_TEXTS) + NON_PHONE_TEXTS
    assert adjacent_numbers_note in ("#", "# #")


def test_precision_and_recall_on_unseen_shapes(spark, sample_dir, detectors):
    def extract_candidates(text):
        return set(re.findall(r"[+(]?\d(?:[-‑–./() \xa0]{0,3}\d){6,}", text))

    def get_shape(number):
        return re.sub(r"\d", "9", number)

    rows = read_table_rows(
        sample_dir, "contact_notes", "written_on", "body", "phone_spans"
    )
    notes = [row for row in rows if None not in row]
    train_shapes = {
        get_shape(candidate)
        for written_on, body, _ in notes
        if written_on.year < 2024
        for candidate in extract_candidates(body)
    }
    holdout_notes = [
        (body, spans) for written_on, body, spans in notes if written_on.year >= 2024
    ]
    labels_and_predictions = []
    redacted_notes = redact_notes(
        spark, detectors["by marks"], [body for body, _ in holdout_notes]
    )
    for (body, spans), redacted_body in zip(holdout_notes, redacted_notes):
        annotated_phones = [
            body[span["start"] - 1 :][: span["length"]] for span in spans
        ]
        unseen_candidates = (
            candidate
            for candidate in extract_candidates(body)
            if get_shape(candidate) not in train_shapes
        )
        labels_and_predictions += [
            (
                any(phone in candidate for phone in annotated_phones),
                candidate not in redacted_body,
            )
            for candidate in unseen_candidates
        ]
    true_positives = labels_and_predictions.count((True, True))
    assert true_positives > 50 and labels_and_predictions.count((False, False)) > 15
    assert true_positives >= 0.9 * sum(
        is_phone for is_phone, _ in labels_and_predictions
    )
    assert true_positives >= 0.9 * sum(
        is_masked for _, is_masked in labels_and_predictions
    )


def test_redaction_changes_only_phone_numbers(spark, detectors):
    template = "call us on {0}, best before 2019-01-19\n" * 2000 + "é"
    rows = [(1, template.format("040-5550142")), (2, None), (2, None), (3, "")]
    policy = RedactionPolicy(detector=detectors["by marks"])
    first, *rest = collect_sorted_rows(
        redact_table(make_df(spark, "id int, note string", rows), policy)
    )
    assert first == (1, template.format("******"), [("note", "PHONE_NUMBER", 2000)])
    assert rest == [(2, None, []), (2, None, []), (3, "", [])]


def test_adjacent_numbers_are_split_by_shape(spark, detectors):
    notes = [
        "Call (635) 555-0112 (292) 555-0133",
        "Call 555-0142 06 55 50 75 43, 09210/55557",
    ]
    assert redact_notes(spark, detectors["by marks"], notes) == [
        "Call # #",
        "Call # #, #",
    ]


def test_regex_is_not_recompiled_per_row(spark):
    schema = "note string, spans array<struct<start int, length int>>"
    notes_df = spark.createDataFrame([("call 555-0142", [(6, 8)])], schema)
    policy = RedactionPolicy(detector=PhoneDetector(shapes=["999-9999"]))
    for df in redact_table(notes_df, policy), build_annotated_examples(
        notes_df, "note", "spans"
    ):
        assert "split(" not in df._jdf.queryExecution().optimizedPlan().toString()


def test_large_vocabulary_maps_each_word_to_its_weight(spark):
    words = [
        first + second for first in "abcdefghéñßж中" for second in "klmnopqrstüяの"
    ]
    weights = {f"after {word}": (9.0, -9.0)[i % 2] for i, word in enumerate(words)}
    notes = [f"555-0142 {word}" for word in [*words, "unknown", f". {words[0]}"]]
    redacted_notes = redact_notes(spark, PhoneDetector(weights), notes, "LOW")
    assert [note for note in redacted_notes if note not in notes] == [
        f"# {word}" for word in words[::2]
    ]


def test_higher_sensitivity_redacts_more(spark):
    notes = [
        "call us on 040-5550142",
        "maybe +49 555 0142",
        "maybe 55501421234",
        "due 2019-01-19",
    ]
    redaction_counts = [
        "".join(redact_notes(spark, PhoneDetector(), notes, level)).count("#")
        for level in SENSITIVITIES
    ]
    assert redaction_counts == [1, 2, 3]


@pytest.mark.parametrize("sensitivity", SENSITIVITIES)
def test_single_class_training_warns_and_falls_back_to_built_in_rules(
    spark, caplog, sensitivity
):
    employees_df = make_df(
        spark, "homephone string, birthdate string", [("(71) 555-4848", "1955-03-04")]
    )
    detector = PhoneDetector.fit(
        build_weakly_labelled_examples(employees_df.select("birthdate"))
    )
    assert "one class" in caplog.text
    redacted_df = redact_table(
        employees_df, RedactionPolicy("#", sensitivity, detector)
    )
    assert redacted_df.first()[:2] == ("#", "1955-03-04")


def test_detector_json_round_trips_without_leaking_phone_numbers(detectors):
    detector_json = detectors["by marks"].to_json()
    assert (
        PhoneDetector.from_json(detector_json) == detectors["by marks"]
        and "555" not in detector_json
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_detector_finds_all_rule_based_matches(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    model_matches = privacy.phone_entity_detection_model(spark, data_dir).collect()
    rule_matches = (
        privacy.review_text_redaction(spark, data_dir)
        .where("phone_count > 0")
        .collect()
    )
    detected_review_keys = {
        row.row_key for row in model_matches if row.table_name == "product_reviews"
    }
    assert detected_review_keys >= {str(row.num) for row in rule_matches}
    assert not any(
        re.search(r"\(\d{3}\) ?\d{3}-\d{4}", row.redacted_text) for row in model_matches
    )
