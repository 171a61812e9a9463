"""Byte-level deduplication of long substrings with a depth-limited suffix array.

Suffixes are ordered by a most-significant-digit radix sort on only their first ``min_length``
bytes. The groups that are still tied at that depth are exactly the repeated substrings.

The array is built in independent buckets (see ``repeats``). A suffix whose anchor occurs only once
in the corpus is already known to be unique, so its bytes are never shuffled.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list

from stowline.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    row_lengths,
    concat_ranges,
)
from stowline.llm.documents import KEY_COLUMNS
from stowline.llm.repeats import (
    SkewConfig,
    WindowTokenizer,
    compute_anchors,
    encode_texts,
    remove_repeats,
)
from stowline.llm.tasks import materialize_and_release_shuffles

MIN_LENGTH = 200

_DIGIT_BYTES = 4


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    skew_config: SkewConfig = SkewConfig(),
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that occurs more than once.

    For every row, returns ``doc_id``, ``n_bytes``, the maximal ``removed`` byte ranges, and the
    ``kept`` bytes, which may begin or end mid-character. All occurrences are removed, including
    overlapping ones and repeats within a document; substrings never span documents. Null texts are
    treated as empty, and texts shorter than ``min_length`` are unchanged. Repeated rows count as
    duplicates regardless of their ids.
    """
    tokenizer = WindowTokenizer(
        min_length, bytearray, bytes, partial(np.frombuffer, dtype=np.uint8)
    )
    encoded_df = encode_texts(docs)
    unique_spans_df = (
        compute_anchors(encoded_df, tokenizer)
        .groupBy("anchor")
        .agg(
            F.sum("copies").alias("copies"),
            *(F.max(name).alias(name) for name in [*KEY_COLUMNS, "span"]),
        )
        .where("copies = 1")
        .groupBy(*KEY_COLUMNS)
        .agg(collect_list("span").alias("cleared"))
    )
    result_df = remove_repeats(
        encoded_df,
        materialize_and_release_shuffles(unique_spans_df),
        tokenizer,
        _find_unique_suffixes,
        skew_config,
    )
    return result_df.withColumnRenamed("n_tokens", "n_bytes")


def find_duplicate_suffixes(
    data: bytes, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Return the starts whose first ``depth`` bytes repeat within their bucket, in suffix order.

    Each radix pass sorts the suffixes by their current group and next digit. A suffix in a
    singleton group is fully sorted and is dropped from later passes.
    """
    digits = np.ndarray(len(data), ">u4", data + bytes(_DIGIT_BYTES), strides=1).astype(
        np.uint32
    )
    groups = buckets.astype(np.int64) << 32
    for offset in range(0, depth, _DIGIT_BYTES):
        excess_bits = 8 * max(0, offset + _DIGIT_BYTES - depth)
        keys = groups | digits[offset:].take(starts) >> excess_bits
        if offset and np.array_equal(run_start_mask(keys), run_start_mask(groups)):
            continue
        order = np.argsort(keys, kind="stable" if offset else None)
        is_group_start = run_start_mask(keys[order])
        is_tied = ~is_group_start
        is_tied[:-1] |= ~is_group_start[1:]
        starts = starts[order[is_tied]]
        groups = np.cumsum(is_group_start[is_tied]) << 32
    return starts


def _find_unique_suffixes(
    stretches: list[bytes], buckets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    lengths = row_lengths(stretches)
    counts = lengths - depth + 1
    starts = concat_ranges(lengths_to_offsets(lengths)[:-1], counts)
    is_unique = np.ones(lengths.sum(), bool)
    is_unique[
        find_duplicate_suffixes(
            b"".join(stretches), starts, np.repeat(buckets, counts), depth
        )
    ] = False
    return is_unique[starts], counts
