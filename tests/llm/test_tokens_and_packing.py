"""Tests that token ids match the reference tokenizer and each token is packed exactly once."""

import itertools
import math
import random
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from stowline.llm import packing, queries
from stowline.llm.tokens import FragmentEncoder, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import make_df, collect_sorted_rows

TEXT_FRAGMENTS = [
    *" \n\t\r.,'-0aZsé中Σİß\u0301\u00a0\u0085\u2003\u3000\x1c\x00",
    "  ",
    "'ll",
    "<|endoftext|>",
]


@cache
def encoders(name):
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    reference_tokenizer.encode_special_tokens = True
    return reference_tokenizer, FragmentEncoder(
        Path(resolve_tokenizer_path(name)).read_text("utf-8")
    )


def encode_token_ids(name, text):
    return encoders(name)[0].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [queries.BYTE_VOCABULARY, queries.WORD_VOCABULARY])
@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_fragment_encoder_matches_reference_tokenizer(name, texts):
    encoder = encoders(name)[1]
    ids, offsets = encoder.encode(pa.array(texts))
    assert encoder.cuts_texts
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
        encode_token_ids(name, t) for t in texts
    ]


def test_falls_back_to_full_text_when_tokens_span_fragment_boundaries():
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "end.": 1}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    assert FragmentEncoder(tokenizer.to_str()).encode(pa.array(["the end."]))[
        0
    ].tolist() == [0, 1]


@given(st.lists(st.integers(1, 30), max_size=9), st.integers(0, 60))
def test_best_fit_combination_matches_brute_force(lengths, capacity):
    best_fit = packing.find_best_fit_combination(
        sorted(set(lengths)), Counter(lengths), capacity
    )
    subset_sums = map(sum, itertools.product(*[(0, length) for length in lengths]))
    assert Counter(best_fit) <= Counter(lengths)
    assert sum(best_fit) == max(total for total in subset_sums if total <= capacity)


def test_minimum_slack_uses_fewer_bins_than_first_fit():
    plan = packing.plan_bins(Counter([5, 4, 4, 3, 2, 2]), 10)
    assert plan == [([5, 3, 2], 1), ([4, 4, 2], 1)]


def test_plan_for_billions_of_pieces_is_compact_and_near_optimal():
    rng = random.Random(1)
    histogram = {length: rng.randrange(1, 10**10 // length) for length in range(1, 513)}
    plan = packing.plan_bins(histogram, 512)
    packed_counts = Counter()
    for lengths, n_bins in plan:
        assert sum(lengths) <= 512
        packed_counts.update(
            {length: count * n_bins for length, count in Counter(lengths).items()}
        )
    n_tokens = sum(length * count for length, count in histogram.items())
    assert packed_counts == histogram and len(plan) < 2000
    assert sum(n_bins for _, n_bins in plan) <= 1.001 * n_tokens / 512


def test_edge_case_rows_are_split_and_packed_losslessly(spark):
    rows = EDGE_CASE_ROWS + [(10 + n, generate_text(n, n % 20)) for n in range(200)]
    capacity = 64
    pieces_df = packing.tokenize_and_split(
        make_documents_df(spark, rows), queries.load_packing_vocabulary(spark), capacity
    )
    packed_df = packing.pack(pieces_df, capacity)
    expected = []
    for doc_id, text in rows:
        ids = np.array([*encode_token_ids(queries.BYTE_VOCABULARY, text), 0], "<u4")
        boundaries = [
            0,
            *range(len(ids) % capacity or capacity, len(ids) + 1, capacity),
        ]
        for piece_index, (start, end) in enumerate(itertools.pairwise(boundaries)):
            expected.append(
                (doc_id, piece_index, start, end - start, ids[start:end].tobytes())
            )
    actual = packed_df.collect()
    assert collect_sorted_rows(row[:5] for row in actual) == collect_sorted_rows(
        expected
    )

    sequences = {
        row.sequence_id: row.ids for row in packing.build_sequences(packed_df).collect()
    }
    n_tokens = sum(row.length for row in actual)
    assert all(
        sequences[row.sequence_id].startswith(row.ids, 4 * row.offset) for row in actual
    )
    assert len({(row.sequence_id, row.offset) for row in actual}) == len(actual)
    assert sum(map(len, sequences.values())) == 4 * n_tokens
    assert max(map(len, sequences.values())) == 4 * capacity
    assert len(sequences) <= math.ceil(n_tokens / capacity) + 1


def test_tie_breaking_is_independent_of_partitioning_and_extra_columns(spark):
    schema = (
        "doc_id long, piece int, length long, number string, row string, offset string"
    )
    pieces_df = make_df(
        spark, schema, [(n, 0, 3 + n % 2, "a", "b", "c") for n in range(60)]
    )
    single_partition_rows, multi_partition_rows = (
        collect_sorted_rows(packing.pack(pieces_df.repartition(n_partitions), 7))
        for n_partitions in (1, 5)
    )
    assert (
        single_partition_rows == multi_partition_rows
        and len({row[-2] for row in single_partition_rows}) == 30
    )


def test_pack_accepts_empty_input_and_rejects_oversized_piece(spark):
    pieces_df = packing.tokenize_and_split(
        make_documents_df(spark, []), queries.load_packing_vocabulary(spark)
    )
    assert packing.pack(pieces_df).collect() == []
    with pytest.raises(ValueError, match="no length from 1 to 8"):
        packing.pack(
            make_df(spark, "doc_id long, piece int, length long", [(1, 0, 9)]), 8
        )
