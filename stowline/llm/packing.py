"""Best-fit packing of documents into training sequences, using the minimum bin slack heuristic.

Pieces of equal length are interchangeable, so bins are planned from a histogram of lengths. The
histogram has at most ``capacity`` entries regardless of corpus size, and the plan is as good as one
computed from the individual pieces. Spark then ranks pieces by length and maps each rank to a slot.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from stowline.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges
from stowline.llm.documents import select_texts
from stowline.llm.tasks import Columns, map_batches, rebatch_by_text_size
from stowline.llm.tokens import Vocabulary
from stowline.operators.ordering import with_global_row_number
from stowline.sources.storage import materialize

SEQUENCE_LENGTH = 2048


class PackingPattern(NamedTuple):
    """A combination of piece lengths that share a bin, and the number of bins that use it."""

    lengths: list[int]
    bins: int


def tokenize_and_split(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize documents and split those longer than ``capacity`` into pieces.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian 32-bit). Every piece except a document's first has ``capacity``
    tokens. Null or empty text yields one piece containing the end token. Each row is treated as a
    separate document, even if its id is null or duplicated.
    """
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_batches(
        select_texts(docs), partial(_split_into_pieces, vocabulary, capacity), schema
    )


def pack(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, aiming to minimize the sequence count.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Other columns
    are passed through and shuffled once. Length ties are broken by id and piece, so the result is
    independent of partitioning. Empty input produces no rows.
    """
    numbered_df = materialize(
        pieces.drop("sequence_id", "offset").select(
            monotonically_increasing_id().alias("number"), struct("*").alias("row")
        )
    )
    lengths_df = numbered_df.select("row.length", "row.doc_id", "row.piece", "number")
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(lengths_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    slots = pieces.sparkSession.sparkContext.broadcast(
        _build_slots(plan_bins(histogram, capacity))
    )
    assignments_df = map_batches(
        with_global_row_number(lengths_df, lengths_df.columns, "rank").select(
            "number", "rank"
        ),
        partial(_assign_slots, slots),
        "number bigint, sequence_id bigint, offset bigint",
    )
    packed_df = numbered_df.join(assignments_df.hint("shuffle_hash"), "number")
    return packed_df.select("row.*", "sequence_id", "offset")


def build_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "length", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Greedily fill each bin with the combination of remaining lengths that minimizes slack.

    Each bin is seeded with the longest remaining piece (Fleszar and Hindi, 2002); otherwise long
    pieces would be left with no short ones to pair with. A combination remains optimal while enough
    pieces of its lengths remain, so all bins that use it are allocated in one step.
    """
    remaining = Counter(histogram)
    available = sorted(histogram)
    plan = []
    while available:
        longest = available[-1]
        remaining[longest] -= 1
        lengths = [
            longest,
            *find_best_fit_combination(available, remaining, capacity - longest),
        ]
        remaining[longest] += 1
        pattern_counts = Counter(lengths)
        num_bins = min(
            remaining[length] // count for length, count in pattern_counts.items()
        )
        for length, count in pattern_counts.items():
            remaining[length] -= num_bins * count
            if not remaining[length]:
                available.remove(length)
        plan.append(PackingPattern(lengths, num_bins))
    return plan


def find_best_fit_combination(
    sorted_lengths: Sequence[int], counts: Mapping[int, int], capacity: int
) -> list[int]:
    """Return the lengths with the largest sum up to ``capacity``, without exceeding their ``counts``.

    Solves bounded subset sum with a bitset: bit ``s`` of ``reachable`` is set if some combination
    sums to ``s``. ``sorted_lengths`` must be ascending. The longest are tried first and the search
    stops at an exact fit, which saves short pieces for later bins.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length in reversed(sorted_lengths[: bisect_right(sorted_lengths, capacity)]):
        for _ in range(min(counts[length], capacity // length)):
            steps.append((length, reachable))
            reachable |= (reachable << length) & capacity_mask
        if reachable >> capacity:
            break
    total, selected = reachable.bit_length() - 1, []
    for length, prev_reachable in reversed(steps):
        if not (prev_reachable >> total) & 1:
            selected.append(length)
            total -= length
    return selected[::-1]


def _split_into_pieces(
    vocabulary: Vocabulary, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in rebatch_by_text_size(batches):
        ids, doc_offsets = vocabulary.encode(batch["text"])
        piece_counts = -(-np.diff(doc_offsets) // capacity)
        row = np.repeat(np.arange(len(batch)), piece_counts)
        piece = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        piece_offsets = np.concatenate(
            [[0], doc_offsets[row + 1] - (piece_counts[row] - 1 - piece) * capacity]
        )
        start = piece_offsets[:-1] - doc_offsets[row]
        yield batch["doc_id"].take(row), piece, start, np.diff(
            piece_offsets
        ), to_binary_array(ids, piece_offsets)


def _build_slots(plan: Sequence[PackingPattern]) -> np.ndarray:
    """Return (bin count, first bin, offset) for each pattern slot, sorted by piece length."""
    first_bins = accumulate((pattern.bins for pattern in plan), initial=0)
    slots = sorted(
        (length, pattern.bins, first_bin, offset)
        for pattern, first_bin in zip(plan, first_bins)
        for length, offset in zip(
            pattern.lengths, accumulate(pattern.lengths, initial=0)
        )
    )
    return np.array(slots, np.int64).reshape(-1, 4)[:, 1:]


def _assign_slots(
    slots: Broadcast[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    bin_counts, first_bin, offset = slots.value.T
    first_rank = lengths_to_offsets(bin_counts) + 1
    for batch in batches:
        rank = batch["rank"].to_numpy()
        slot = np.searchsorted(first_rank, rank, "right") - 1
        yield batch["number"], first_bin[slot] + rank - first_rank[slot], offset[slot]
