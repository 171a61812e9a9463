"""Shared logic for both substring deduplicators: co-locate identical windows and remove them.

A window is a fixed number of consecutive tokens in one document. One record per window would be
hundreds of times the corpus size, so windows are shuffled in segments: consecutive windows with the
same anchor (minimizer), the minimum hash of a window's n-grams. Identical windows have the same
anchor, so they end up in the same partition.

Only unique windows are joined back to their document, and all others are removed. A unique window
belongs to exactly one document, so duplicates can be pre-aggregated into a count at any stage. Even
a passage found in a third of all documents never becomes a large group or a hot join key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc
from xxhash import xxh3_64_intdigest

from stowline.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    row_lengths,
    rolling_hashes,
)
from stowline.llm.documents import KEY_COLUMNS, KEY_SCHEMA, row_key, select_texts
from stowline.llm.tasks import BATCH_BYTES, Columns, map_batches, rebatch_by_text_size
from stowline.sources.sizing import get_shuffle_partitions

# A span of windows is packed into one integer as ``first << SPAN_BITS | stop``.
SPAN_BITS = 32
_SPAN_MASK = (1 << SPAN_BITS) - 1

_TILE_TOKENS = 1 << 15
# Periodic text has a single anchor regardless of length. Splitting it at this size lets the chunks
# deduplicate to a few segments.
_MAX_SEGMENT_WINDOWS = 840
_MERGE_BATCH_SIZE = 1 << 17
_BUCKET_BYTES = 1 << 20
_MAX_HOT_ANCHORS = 1 << 16

_SEGMENT_SCHEMA = f"anchor bigint, text binary, copies int, {KEY_SCHEMA}, first int"
_RESULT_SCHEMA = "doc_id bigint, n_tokens bigint, removed array<struct<start bigint, end bigint>>, kept binary"


@dataclass(frozen=True)
class WindowTokenizer:
    """Defines the window width in tokens and how UTF-8 text is tokenized and rejoined.

    ``numbers`` maps equal tokens to equal integers; it only affects how windows are partitioned.
    """

    width: int
    split: Callable[[bytes], Sequence]
    join: Callable[[Sequence], bytes]
    numbers: Callable[[Sequence], np.ndarray]

    def text_of(self, tokens: Sequence, first: int, stop: int) -> bytes:
        """Return the text covered by the windows in ``[first, stop)``."""
        return self.join(tokens[first : stop + self.width - 1])

    def uncleared(
        self, tokens: Sequence, unique_spans: Iterable[int]
    ) -> Iterator[tuple[int, int]]:
        """Yield the ``(first, stop)`` window ranges not covered by ``unique_spans``."""
        cursor = 0
        n_windows = len(tokens) - self.width + 1
        for span in sorted(unique_spans):
            if span >> SPAN_BITS > cursor:
                yield cursor, span >> SPAN_BITS
            cursor = span & _SPAN_MASK
        if cursor < n_windows:
            yield cursor, n_windows


@dataclass(frozen=True)
class SkewConfig:
    """Settings for detecting hot anchors by sampling a fraction (``share``) of the documents.

    An anchor is hot if its sampled count reaches a quarter of the average per-task load, with the
    threshold clamped between ``fewest`` and ``most``. Its windows are then partitioned individually
    by their own hash. Sampling therefore affects where a window is compared, but not the result.
    """

    share: float = 0.02
    fewest: int = 10
    most: int = 600


class AnchorRuns(NamedTuple):
    """Runs of windows sharing an anchor. ``recurs`` flags runs in which the anchor repeats."""

    row: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


# ((anchor, text), position). The position is the ``KEY_COLUMNS`` values and first window index,
# or None if the segment occurs more than once.
_Segment = tuple[tuple[int, bytes], tuple[int, int, int] | None]

# Takes segment texts, their bucket ids and the window width. Returns a per-window uniqueness mask
# and the number of windows in each segment.
FindUnique = Callable[[list[bytes], np.ndarray, int], tuple[np.ndarray, np.ndarray]]


def encode_texts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``KEY_COLUMNS`` and ``text`` encoded as UTF-8 bytes."""
    return select_texts(docs).select("doc_id", *row_key(), col("text").cast("binary"))


def remove_repeats(
    encoded_docs: DataFrame,
    known_unique: DataFrame,
    windows: WindowTokenizer,
    find_unique: FindUnique,
    skew_config: SkewConfig,
) -> DataFrame:
    """Remove repeated windows, comparing only those that a prefilter has not proven unique.

    ``known_unique`` has at most one row per ``KEY_COLUMNS`` value. Its ``cleared`` column holds
    the spans of windows that are guaranteed to be unique.
    """
    # Both consumers of this join read the same columns, so Spark shuffles the texts only once.
    prefiltered_docs = encoded_docs.join(
        known_unique.hint("shuffle_hash"), KEY_COLUMNS, "left"
    )
    sc = encoded_docs.sparkSession.sparkContext
    hot_anchors = sc.broadcast(_find_hot_anchors(encoded_docs, windows, skew_config))
    distinct_segments = (
        map_batches(
            prefiltered_docs,
            partial(_emit_segments, windows, hot_anchors),
            _SEGMENT_SCHEMA,
        )
        .repartition("anchor")
        .groupBy("anchor", "text")
        .agg(
            F.sum("copies").alias("copies"),
            *(F.max(name).alias(name) for name in [*KEY_COLUMNS, "first"]),
        )
        .sortWithinPartitions("anchor")
    )
    unique_spans = (
        map_batches(
            distinct_segments,
            partial(_find_unique_spans, find_unique, windows),
            f"{KEY_SCHEMA}, span bigint",
        )
        .groupBy(*KEY_COLUMNS)
        .agg(collect_list("span").alias("unique"))
    )
    docs_with_spans = prefiltered_docs.join(
        unique_spans.hint("shuffle_hash"), KEY_COLUMNS, "left"
    )
    return map_batches(
        docs_with_spans, partial(_remove_repeated_spans, windows), _RESULT_SCHEMA
    )


def compute_anchors(encoded_docs: DataFrame, windows: WindowTokenizer) -> DataFrame:
    """Return ``anchor``, ``copies`` (capped at 2), ``KEY_COLUMNS`` and ``span`` per anchor run."""
    schema = f"anchor bigint, copies int, {KEY_SCHEMA}, span bigint"
    return map_batches(encoded_docs, partial(_emit_anchors, windows), schema)


def find_anchor_runs(rows: Sequence[np.ndarray], width: int) -> AnchorRuns:
    """Split the windows of each row of token ids into runs with the same anchor."""
    lengths = row_lengths(rows)
    if not (lengths >= width).any():
        return AnchorRuns(*np.zeros((5, 0), np.int64))
    offsets = lengths_to_offsets(lengths)
    starts, positions, hashes = _find_minimizers(np.concatenate(rows), width)
    first = np.sort(np.concatenate([starts, offsets[:-1][lengths >= width]]))
    row = np.searchsorted(offsets, first, "right") - 1
    in_bounds = first + width <= offsets[row + 1]
    first, row = first[in_bounds], row[in_bounds]
    anchor_idx = np.searchsorted(starts, first, "right") - 1
    run_starts = np.flatnonzero(
        run_start_mask(hashes[anchor_idx]) | run_start_mask(row)
    )
    recurs = (
        np.maximum.reduceat(positions[anchor_idx], run_starts)
        != positions[anchor_idx[run_starts]]
    )
    first, row = first[run_starts], row[run_starts]
    stop = np.minimum(np.append(first[1:], offsets[-1]), offsets[row + 1] - width + 1)
    return AnchorRuns(
        row,
        first - offsets[row],
        stop - offsets[row],
        hashes[anchor_idx[run_starts]],
        recurs,
    )


def flags_to_spans(
    flags: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and packed, row-relative span of each run of set flags.

    ``flags`` is a flattened array of rows whose lengths are given by ``counts``.
    """
    offsets = lengths_to_offsets(counts)
    is_run_start = run_start_mask(flags)
    is_run_start[offsets[:-1][counts > 0]] = True
    starts = np.flatnonzero(is_run_start)
    first = starts[flags[starts]]
    stop = np.append(starts, len(flags))[1:][flags[starts]]
    row = np.searchsorted(offsets, first, "right") - 1
    return row, (first - offsets[row]) << SPAN_BITS | (stop - offsets[row])


def _find_minimizers(token_ids: np.ndarray, width: int) -> list[np.ndarray]:
    """Return the window indices where the minimizer changes, with its new position and hash."""
    ngram_size, tile_results = max(1, width // 3), []
    for offset in range(0, len(token_ids) - width + 1, _TILE_TOKENS):
        hashes = rolling_hashes(
            token_ids[offset : offset + _TILE_TOKENS + width - 1], ngram_size
        ).view(np.int64)
        minima = hashes & ~_SPAN_MASK | np.arange(len(hashes))
        covered = 1
        while step := min(covered, width - ngram_size + 1 - covered):
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        run_starts = np.flatnonzero(run_start_mask(minima))
        positions = minima[run_starts] & _SPAN_MASK
        tile_results.append(
            (offset + run_starts, offset + positions, hashes[positions])
        )
    return [np.concatenate(column) for column in zip(*tile_results)]


def _emit_anchors(
    windows: WindowTokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in rebatch_by_text_size(batches):
        rows = [
            windows.numbers(windows.split(text)) for text in batch["text"].to_pylist()
        ]
        runs = find_anchor_runs(rows, windows.width)
        keys = (batch[name].take(runs.row) for name in KEY_COLUMNS)
        yield runs.anchor, 1 + runs.recurs, *keys, runs.first << SPAN_BITS | runs.stop


def _find_hot_anchors(
    encoded_docs: DataFrame, windows: WindowTokenizer, skew_config: SkewConfig
) -> set[int]:
    frequent_anchors = (
        compute_anchors(encoded_docs.sample(skew_config.share, seed=1), windows)
        .rollup("anchor")
        .count()
        .where(col("count") >= skew_config.fewest)
        .orderBy(desc("count"))
    )
    anchor_counts = dict(frequent_anchors.take(_MAX_HOT_ANCHORS))
    avg_task_load = anchor_counts.pop(None, 0) / get_shuffle_partitions(
        encoded_docs.sparkSession
    )
    threshold = min(avg_task_load / 4, skew_config.most)
    return {anchor for anchor, count in anchor_counts.items() if count >= threshold}


def _emit_segments(
    windows: WindowTokenizer,
    crowded: Broadcast[set[int]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    for batch in rebatch_by_text_size(batches, 8 * BATCH_BYTES):
        passages = _merge_segments(_iter_candidate_passages(windows, batch))
        segments = _merge_segments(_split_by_anchor(windows, passages))
        for chunk in batched(
            _split_hot_segments(windows, segments, crowded.value), _MERGE_BATCH_SIZE
        ):
            rows = [
                (*segment, 1, *position) if position else (*segment, 2, 0, 0, 0)
                for segment, position in _merge_segments(chunk)
            ]
            yield list(zip(*rows))


def _merge_segments(segments: Iterable[_Segment]) -> list[_Segment]:
    positions = {}
    for segment, position in segments:
        positions[segment] = None if segment in positions else position
    return list(positions.items())


def _iter_candidate_passages(
    windows: WindowTokenizer, batch: pa.RecordBatch
) -> Iterator[_Segment]:
    columns = (batch[name].to_pylist() for name in [*KEY_COLUMNS, "text", "cleared"])
    for *key, text, known_unique in zip(*columns):
        tokens = windows.split(text)
        for first, stop in windows.uncleared(tokens, known_unique or ()):
            yield (0, windows.text_of(tokens, first, stop)), (*key, first)


def _split_by_anchor(
    windows: WindowTokenizer, passages: list[_Segment]
) -> Iterator[_Segment]:
    tokens = [windows.split(text) for (_, text), _ in passages]
    runs = find_anchor_runs([windows.numbers(row) for row in tokens], windows.width)
    for row, first, stop, anchor, _ in zip(*(column.tolist() for column in runs)):
        for start in range(first, stop, _MAX_SEGMENT_WINDOWS):
            text = windows.text_of(
                tokens[row], start, min(stop, start + _MAX_SEGMENT_WINDOWS)
            )
            yield (anchor, text), _shift_position(passages[row][1], start)


def _split_hot_segments(
    windows: WindowTokenizer, segments: list[_Segment], crowded: set[int]
) -> Iterator[_Segment]:
    for (anchor, text), position in segments:
        if anchor not in crowded:
            yield (anchor, text), position
            continue
        tokens = windows.split(text)
        for first in range(len(tokens) - windows.width + 1):
            window = windows.text_of(tokens, first, first + 1)
            yield (xxh3_64_intdigest(window) >> 1, window), _shift_position(
                position, first
            )


def _shift_position(
    position: tuple[int, int, int] | None, offset: int
) -> tuple[int, int, int] | None:
    return position and (position[0], position[1], position[2] + offset)


def _find_unique_spans(
    find_unique: FindUnique, windows: WindowTokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for table in _rebatch_by_anchor(batches):
        bucket_ids = np.cumsum(run_start_mask(table["anchor"].to_numpy()))
        is_unique, counts = find_unique(
            table["text"].to_pylist(), bucket_ids, windows.width
        )
        row, spans = flags_to_spans(
            is_unique & np.repeat(table["copies"].to_numpy() == 1, counts), counts
        )
        first = table["first"].to_numpy()[row].astype(np.int64)
        yield *(table[name].take(row) for name in KEY_COLUMNS), spans + (
            first << SPAN_BITS | first
        )


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch anchor-sorted rows into small tables, keeping each anchor's rows together."""
    pending = []
    for batch in rebatch_by_text_size(batches, _BUCKET_BYTES):
        anchors = batch["anchor"].to_numpy()
        if last_bucket_start := int(np.searchsorted(anchors, anchors[-1])):
            yield pa.Table.from_batches([*pending, batch[:last_bucket_start]])
            pending = []
        pending.append(batch[last_bucket_start:])
    if pending:
        yield pa.Table.from_batches(pending)


def _remove_repeated_spans(
    windows: WindowTokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    def deduplicate(
        text: bytes, known_unique: list[int] | None, unique_spans: list[int] | None
    ) -> tuple:
        tokens, boundaries = windows.split(text), []
        for first, stop in windows.uncleared(
            tokens, (known_unique or []) + (unique_spans or [])
        ):
            if boundaries and first <= boundaries[-1]:
                boundaries[-1] = stop + windows.width - 1
            else:
                boundaries += first, stop + windows.width - 1
        intervals = list(pairwise([0, *boundaries, len(tokens)]))
        retained_tokens = tokens[:0]
        for start, end in intervals[::2]:
            retained_tokens += tokens[start:end]
        return len(tokens), intervals[1::2], windows.join(retained_tokens)

    for batch in rebatch_by_text_size(batches):
        columns = (batch[name].to_pylist() for name in ("text", "cleared", "unique"))
        yield batch["doc_id"], *zip(*map(deduplicate, *columns))
