"""Tests for lossless round trips and corruption detection in token files."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stowline.llm.queries import WORD_VOCABULARY
from stowline.llm.range_coder import (
    MAX_ALPHABET,
    CorruptBlock,
    decode_block,
    encode_block,
)
from stowline.llm.token_files import read_token_files, write_token_files
from stowline.llm.tokens import Vocabulary, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.llm.test_tokens_and_packing import encode_token_ids
from tests.support import list_parquet_files, collect_sorted_rows


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary.load(spark, resolve_tokenizer_path(WORD_VOCABULARY), end_id=1)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 5) | st.integers(0, 60_000), max_size=60))
def test_short_blocks_round_trip(ids):
    assert decode_block(encode_block(np.array(ids))).tolist() == ids


@pytest.mark.parametrize("count", [1024, 1025, 200_000])
@pytest.mark.parametrize("alphabet", [1, 3, MAX_ALPHABET])
def test_long_blocks_round_trip(count, alphabet):
    ids = alphabet - 1 - (np.random.default_rng(count).zipf(1.2, count) - 1) % alphabet
    assert np.array_equal(decode_block(encode_block(ids)), ids)


@pytest.mark.parametrize(("order", "most_bits"), [(0, 6.3), (1, 0.5), (2, 1.0)])
def test_each_context_order_compresses_patterns_of_that_order(order, most_bits):
    rng = np.random.default_rng(order)
    patterns = [
        rng.integers(64, size=300_000),
        np.arange(61),
        rng.integers(64, size=300),
    ]
    ids = np.resize(patterns[order], 300_000) * 700
    assert 8 * len(encode_block(ids)) / len(ids) < most_bits


def test_checksums_detect_corruption():
    block = encode_block(np.arange(300) % 17)
    # Deliberately corrupt each byte in turn.
    for offset in range(len(block)):
        with pytest.raises(CorruptBlock):
            decode_block(
                block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :]
            )
    tampered = block[:12] + bytes(4) + block[16:-4]
    with pytest.raises(CorruptBlock, match="decoded ids"):
        decode_block(tampered + zlib.crc32(tampered).to_bytes(4, "little"))
    with pytest.raises(ValueError, match="below"):
        encode_block(np.array([MAX_ALPHABET]))


def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, tmp_path, vocabulary, large_table_plans
):
    rows = EDGE_CASE_ROWS + [(500 - n, generate_text(n, n)) for n in range(120)]
    write_token_files(
        make_documents_df(spark, rows),
        str(tmp_path / "ids"),
        vocabulary,
        block_ids=1500,
    )
    stored_rows = sorted(
        read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start
    )

    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ]
    expected = collect_sorted_rows(
        (doc_id, [*encode_token_ids(WORD_VOCABULARY, text), 1]) for doc_id, text in rows
    )
    assert collect_sorted_rows(actual) == expected
    assert [row.doc_id for row in stored_rows] == [doc_id for doc_id, _ in expected]
    end_offsets = [row.start + row.n_tokens for row in stored_rows]
    assert [row.start for row in stored_rows] == [0, *end_offsets[:-1]]
    assert (
        pq.read_table(tmp_path / "ids").num_rows > len(list_parquet_files(tmp_path)) > 1
    )


def test_reading_corrupt_file_raises(spark, tmp_path, vocabulary):
    write_token_files(
        make_documents_df(spark, [(1, "a b c")]), str(tmp_path / "ids"), vocabulary
    )
    table = pq.read_table(tmp_path / "ids")
    # Deliberately truncate the block.
    rows = [row | {"block": row["block"][:-1]} for row in table.to_pylist()]
    pq.write_table(
        pa.Table.from_pylist(rows, table.schema), tmp_path / "damaged.parquet"
    )
    with pytest.raises(Exception, match="CorruptBlock"):
        read_token_files(spark, str(tmp_path / "damaged.parquet")).collect()


def test_empty_input_round_trips(spark, tmp_path, vocabulary):
    write_token_files(make_documents_df(spark, []), str(tmp_path / "ids"), vocabulary)
    assert read_token_files(spark, str(tmp_path / "ids")).collect() == []
