"""Tests for greedy string tiling and for detecting verbatim and modified benchmark leaks."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stowline.llm.decontamination import BLOCK_BYTES, drop_contaminated, with_leaks
from stowline.llm.tiling import greedy_string_tiling
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
)
from tests.support import make_df, collect_sorted_rows

ITEM = generate_text(1, 40)
OTHER = generate_text(2, 20)
WORDS = ITEM.split()
BENCHMARK_ITEMS = [
    (1, ITEM),
    (1, ITEM),
    (2, OTHER),
    (None, generate_text(3, 8)),
    (4, None),
    (5, ""),
    (6, "an be"),
]
CONTAMINATED_DOCS = {
    (11, f"{generate_text(11, 30_000)} {ITEM}"): [(1, 1.0)],
    (12, ", ".join(WORDS).upper()): [(1, 1.0)],
    (
        13,
        " so ".join(" ".join(WORDS[start : start + 5]) for start in range(35, -1, -5)),
    ): [(1, 1.0)],
    (14, " ".join(WORDS[:20])): [(1, 0.5)],
    (15, f"{OTHER}\n{ITEM}"): [(1, 1.0), (2, 1.0)],
    (None, generate_text(3, 8)): [(None, 1.0)],
}
CLEAN_DOCS = [
    *EDGE_CASE_ROWS,
    (21, " ".join(WORDS[:19] * 3)),
    (22, " ".join(reversed(WORDS))),
    (23, "an be"),
]


def reference_tiles(item, text, min_match):
    item, text, tiles = list(item), list(text), []
    for length in range(len(item), min_match - 1, -1):
        for item_start in range(len(item) - length + 1):
            for text_start in range(len(text) - length + 1):
                if (
                    item[item_start : item_start + length]
                    == text[text_start : text_start + length]
                ):
                    item[item_start : item_start + length] = "i" * length
                    text[text_start : text_start + length] = "t" * length
                    tiles.append((item_start, text_start, length))
    return tiles


@settings(max_examples=300, deadline=None)
@given(*[st.lists(st.integers(10, 12), max_size=30)] * 2, st.integers(1, 4))
def test_tiling_matches_reference_implementation(item, text, min_match):
    actual = greedy_string_tiling(np.uint64(item), np.uint64(text), min_match)
    assert actual == reference_tiles(item, text, min_match)


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return make_df(spark, "item_id long, text string", items)


@pytest.mark.parametrize(
    "block_bytes", [BLOCK_BYTES, 300], ids=["one block", "several"]
)
def test_with_leaks_flags_only_contaminated_rows(spark, block_bytes):
    docs_df = make_documents_df(
        spark, [*CONTAMINATED_DOCS, *CONTAMINATED_DOCS, *CLEAN_DOCS]
    )
    result_df = with_leaks(docs_df, make_benchmark_df(spark), block_bytes=block_bytes)
    assert result_df.columns == docs_df.columns
    rows = result_df.collect()
    assert len(rows) == 2 * len(CONTAMINATED_DOCS) + len(CLEAN_DOCS)
    for row in rows:
        assert [leak[:2] for leak in row.leaks] == CONTAMINATED_DOCS.get(row[:2], [])


def test_drop_contaminated_preserves_clean_rows(spark):
    clean_df = drop_contaminated(
        make_documents_df(spark, [*CONTAMINATED_DOCS, *CLEAN_DOCS]),
        make_benchmark_df(spark),
    )
    assert collect_sorted_rows(clean_df) == collect_sorted_rows(
        (*row, *CONFLICTING_COLUMNS) for row in CLEAN_DOCS
    )


def test_detects_reordered_item_in_text_without_spaces(spark):
    first = "一列火车每小时行驶六十公里"
    second = "三小时后它走了多远"
    rows = [(1, f"请问{second}？已知{first}呢"), (2, "这列火车三小时后到站")]
    benchmark_df = make_benchmark_df(spark, [(1, f"{first}，{second}？")])
    assert [
        row.doc_id
        for row in drop_contaminated(
            make_documents_df(spark, rows), benchmark_df
        ).collect()
    ] == [2]


def test_handles_empty_benchmark_or_corpus(spark):
    clean_df = drop_contaminated(
        make_documents_df(spark, CONTAMINATED_DOCS), make_benchmark_df(spark, [])
    )
    assert clean_df.count() == len(CONTAMINATED_DOCS)
    assert (
        with_leaks(make_documents_df(spark, []), make_benchmark_df(spark)).collect()
        == []
    )
