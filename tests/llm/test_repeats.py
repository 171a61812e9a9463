"""Tests for byte- and word-level substring deduplication against brute-force window counts."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stowline.llm import substring_dedup
from stowline.llm.repeats import SPAN_BITS, SkewConfig, find_anchor_runs, encode_texts
from stowline.llm.substring_dedup import (
    count_min,
    estimate_unique_spans,
    remove_repeated_words,
)
from stowline.llm.suffix_dedup import remove_repeated_bytes, find_duplicate_suffixes
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("large_table_plans")

ALL_SHARED_ANCHORS = SkewConfig(share=1.0, fewest=2, most=2)


def brute_force(rows, width, tokenize, detokenize):
    tokenized_docs = [tokenize((text or "").encode()) for _, text in rows]
    window_counts = Counter(
        tokens[start : start + width]
        for tokens in tokenized_docs
        for start in range(len(tokens) - width + 1)
    )
    for (doc_id, _), tokens in zip(rows, tokenized_docs):
        duplicate_mask = np.zeros(len(tokens), bool)
        for start in range(len(tokens) - width + 1):
            if window_counts[tokens[start : start + width]] > 1:
                duplicate_mask[start : start + width] = True
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(tokens)), duplicate_mask.tolist().__getitem__
            )
            if is_duplicate
        ]
        deduplicated = detokenize(
            [
                token
                for token, is_duplicate in zip(tokens, duplicate_mask)
                if not is_duplicate
            ]
        )
        yield doc_id, len(tokens), [(run[0], run[-1] + 1) for run in runs], deduplicated


def planted():
    """Build a corpus with periodic text and passages repeated within and across documents.

    Includes passage lengths just below, at and just above the byte and word thresholds.
    """
    passage = generate_text(1, 120)
    ascii_text = generate_text(2, 200).encode("ascii", "ignore").decode()
    texts = [
        f"{generate_text(n + 10, n)} {passage} {generate_text(n + 50, 40)}"
        for n in range(30)
    ]
    for size in (199, 200, 201):
        part = ascii_text[:size]
        ascii_text = ascii_text[size:]
        texts += [f"<{part}>", f"[{part}]"]
    for size in (34, 35, 36):
        texts += [
            f"a {generate_text(size + 900, size)} b",
            generate_text(size + 900, size).replace(" ", "\n\t"),
        ]
    texts += [
        f"{generate_text(3, 50)} - {generate_text(3, 50)}",
        "ab " * 36,
        "y" * 200,
        "z" * 201,
        "é" * 150,
    ]
    texts += [generate_text(4, 300)] * 20 + [
        generate_text(4, 300).replace(" ", " changed ", 1),
        passage[100:500],
    ]
    return EDGE_CASE_ROWS + list(enumerate(texts, 100))


def dense():
    """Build a small-alphabet corpus where short windows repeat by chance with arbitrary overlaps."""
    rng = random.Random(5)
    return [(n, "".join(rng.choices("ab  c", k=rng.randrange(150)))) for n in range(80)]


@pytest.mark.parametrize(
    "crowding", [SkewConfig(), ALL_SHARED_ANCHORS], ids=["plain", "crowded"]
)
@pytest.mark.parametrize(("corpus", "width"), [(planted, 200), (dense, 7), (list, 200)])
def test_byte_dedup_matches_brute_force(spark, corpus, width, crowding):
    actual_df = remove_repeated_bytes(
        make_documents_df(spark, corpus()), width, crowding
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        brute_force(corpus(), width, bytes, bytes)
    )


@pytest.mark.parametrize(
    "crowding", [SkewConfig(), ALL_SHARED_ANCHORS], ids=["plain", "crowded"]
)
@pytest.mark.parametrize(("corpus", "width"), [(planted, 35), (dense, 3), (list, 35)])
def test_word_dedup_matches_brute_force(spark, corpus, width, crowding):
    actual_df = remove_repeated_words(
        make_documents_df(spark, corpus()), width, crowding
    )
    tokenize = lambda text: tuple(text.split())
    detokenize = lambda words: b" ".join(words).decode()
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        brute_force(corpus(), width, tokenize, detokenize)
    )


def test_word_dedup_is_exact_with_far_more_sketch_shards_than_windows(
    spark, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "SHARD_TEXT_BYTES", 1e-4)
    actual_df = remove_repeated_words(make_documents_df(spark, dense()), 3)
    tokenize = lambda text: tuple(text.split())
    detokenize = lambda words: b" ".join(words).decode()
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        brute_force(dense(), 3, tokenize, detokenize)
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=12, max_size=80).map(bytes),
    st.integers(1, 11),
)
def test_radix_sort_returns_exactly_the_duplicate_windows_in_order(data, depth):
    windows = [data[start : start + depth] for start in range(len(data) - depth + 1)]
    duplicate_starts = find_duplicate_suffixes(
        data, np.arange(len(windows)), np.zeros(len(windows), int), depth
    )
    assert [windows[start] for start in duplicate_starts] == sorted(
        window for window in windows if windows.count(window) > 1
    )


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=40), min_size=1, max_size=5),
    st.integers(1, 9),
)
def test_runs_cover_each_window_once_and_equal_windows_share_an_anchor(rows, width):
    covered, anchors = [], {}
    for row_index, run_start, run_stop, anchor, _ in zip(
        *find_anchor_runs([np.uint8(row) for row in rows], width)
    ):
        for start in range(run_start, run_stop):
            covered.append((row_index, start))
            assert (
                anchors.setdefault(
                    tuple(rows[row_index][start : start + width]), anchor
                )
                == anchor
            )
    assert covered == [
        (n, start)
        for n, row in enumerate(rows)
        for start in range(len(row) - width + 1)
    ]


@pytest.mark.parametrize("width", [1, 50, 10_000])
def test_count_min_sketch_never_underestimates(width):
    hashes = np.random.default_rng(1).integers(700, size=1000).astype(np.uint32)
    assert (
        count_min(hashes, np.ones(1000, np.uint32), width)
        >= np.bincount(hashes)[hashes]
    ).all()


def test_prefilter_prunes_nearly_all_unique_windows_and_no_duplicates(spark):
    rows = [(n, generate_text(n, 534)) for n in range(40)] + [
        (n, generate_text(99, 534)) for n in (50, 51)
    ]
    pruned_counts = Counter()
    encoded_df = encode_texts(make_documents_df(spark, rows, 7))
    for doc_id, _, spans in estimate_unique_spans(encoded_df, 35).collect():
        pruned_counts[doc_id] += sum(
            span % (1 << SPAN_BITS) - (span >> SPAN_BITS) for span in spans
        )
    assert (
        pruned_counts[50] == pruned_counts[51] == 0
        and pruned_counts.total() >= 0.99 * 40 * 500
    )
