"""Word-level substring deduplication with a count-min sketch prefilter.

The first pass counts sliding word windows in a count-min sketch. The sketch never underestimates,
so a window with an estimate of one is unique. The second pass groups the remaining windows by their
exact text, which eliminates false positives without missing any duplicates.

A fixed-size sketch would saturate as the corpus grows, and a growing one could not be broadcast,
so the sketch is sharded by hash. Each part of the corpus builds a sparse sketch, the sketches are
merged per shard, and the estimates are shuffled back to their part as one bit per window.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length
from xxhash import xxh3_64_intdigest

from stowline.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    run_start_mask,
    row_lengths,
    concat_ranges,
    rolling_hashes,
)
from stowline.llm.documents import KEY_COLUMNS, KEY_SCHEMA
from stowline.llm.repeats import (
    SkewConfig,
    WindowTokenizer,
    encode_texts,
    remove_repeats,
    flags_to_spans,
)
from stowline.llm.tasks import (
    Columns,
    materialize_and_release_shuffles,
    map_batches,
    map_groups,
    rebatch_by_text_size,
)
from stowline.sources.sizing import get_shuffle_partitions

WINDOW_WORDS = 35
# Bytes of text per sketch shard: about two million windows.
SHARD_TEXT_BYTES = 12 << 20

_PART_BYTES = 6 << 20
# With five sketch rows, the false positive rate for unique windows is about 0.1%.
_CELLS_PER_WINDOW = 4
_ROW_MULTIPLIERS = np.array(
    [xxh3_64_intdigest(bytes([row])) | 1 for row in range(5)], np.uint64
)

# A part's document keys and window counts, plus the shard queried for each window.
_DIRECTORY_TYPE = "struct<ids array<bigint>, texts array<bigint>, windows array<bigint>, asked binary>"
_SKETCH_SCHEMA = (
    f"shard int, part bigint, once binary, twice binary, directory {_DIRECTORY_TYPE}"
)
_ESTIMATE_SCHEMA = f"shard int, part bigint, unique binary, directory {_DIRECTORY_TYPE}"


def remove_repeated_words(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    skew_config: SkewConfig = SkewConfig(),
) -> DataFrame:
    """Remove every word covered by a window that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared exactly. For every row, returns ``doc_id``,
    ``n_words``, the maximal ``removed`` word ranges, and the ``kept`` words joined by single
    spaces. All occurrences are removed, including repeats within a document. A null text has no
    words, and a text shorter than one window keeps all its words. Repeated rows count as
    duplicates regardless of their ids.
    """
    tokenizer = WindowTokenizer(window_words, bytes.split, b" ".join, _hash_words)
    encoded_df = encode_texts(docs)
    unique_spans_df = materialize_and_release_shuffles(
        estimate_unique_spans(encoded_df, window_words)
    )
    result_df = remove_repeats(
        encoded_df, unique_spans_df, tokenizer, _find_unique_windows, skew_config
    )
    return result_df.withColumnRenamed("n_tokens", "n_words").withColumn(
        "kept", col("kept").cast("string")
    )


def estimate_unique_spans(encoded_df: DataFrame, window_words: int) -> DataFrame:
    """Return ``KEY_COLUMNS`` and ``cleared``, the spans of windows with an estimated count of 1."""
    total_bytes = encoded_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    shards = max(
        get_shuffle_partitions(encoded_df.sparkSession),
        math.ceil(total_bytes / SHARD_TEXT_BYTES),
    )
    sketches_df = map_batches(
        encoded_df, partial(_sketch_parts, window_words, shards), _SKETCH_SCHEMA
    )
    estimates_df = map_groups(
        sketches_df, ["shard"], _merge_and_estimate, _ESTIMATE_SCHEMA
    )
    schema = f"{KEY_SCHEMA}, cleared array<bigint>"
    unique_spans_df = map_groups(
        estimates_df, ["part"], partial(_emit_unique_spans, shards), schema
    )
    # A retried task may split its rows into different parts. Either attempt's result is valid.
    return unique_spans_df.dropDuplicates(KEY_COLUMNS)


def count_min(hashes: np.ndarray, counts: np.ndarray, width: int) -> np.ndarray:
    """Build a count-min sketch of the given ``width`` and return each hash's estimated count."""
    estimates = np.full(len(hashes), np.iinfo(np.uint32).max, np.uint32)
    for multiplier in _ROW_MULTIPLIERS:
        cells = _scale_to_range(hashes * multiplier, width)
        row = np.zeros(width, np.uint32)
        np.add.at(row, cells, counts)
        np.minimum(estimates, row.take(cells), out=estimates)
    return estimates


def _scale_to_range(hashes: np.ndarray, size: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(size) >> 32).view(np.int64)


def _hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def _sketch_parts(
    width: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield the singleton (in text order) and repeated 32-bit hashes for each part and shard.

    Part and shard counts both grow with the corpus, so a part emits rows only for shards it uses.
    """

    def partition_by_shard(hashes: np.ndarray, target_shards: np.ndarray) -> pa.Array:
        shard_ids = _scale_to_range(hashes, shards).astype(np.min_scalar_type(shards))
        order = np.argsort(shard_ids, kind="stable")
        offsets = np.append(
            np.searchsorted(shard_ids, target_shards, sorter=order), len(hashes)
        )
        return to_binary_array(hashes.astype(np.uint32)[order], offsets)

    part_id = TaskContext.get().partitionId()
    for batch in rebatch_by_text_size(batches, _PART_BYTES):
        word_hashes = [_hash_words(text.split()) for text in batch["text"].to_pylist()]
        window_counts = np.maximum(row_lengths(word_hashes) - width + 1, 0)
        starts = concat_ranges(
            lengths_to_offsets(row_lengths(word_hashes))[:-1], window_counts
        )
        hashes = rolling_hashes(np.concatenate(word_hashes), width)[starts]
        order = np.argsort(hashes)
        sorted_hashes = hashes[order]
        duplicate_indices = np.flatnonzero(~run_start_mask(sorted_hashes))
        is_singleton = np.ones(len(hashes), bool)
        is_singleton[order[duplicate_indices]] = is_singleton[
            order[duplicate_indices - 1]
        ] = False
        duplicates = sorted_hashes[duplicate_indices]
        sorted_shards = _scale_to_range(sorted_hashes, shards)
        queried_shards = np.where(
            is_singleton, _scale_to_range(hashes, shards), shards
        ).astype(np.min_scalar_type(shards))
        keys = np.stack([batch[name].to_numpy() for name in KEY_COLUMNS])
        # Derive the id from the row keys so a part never gets estimates from a different split.
        part_id = xxh3_64_intdigest(keys, part_id) >> 1
        target_shards = np.union1d(
            sorted_shards[run_start_mask(sorted_shards)], [part_id % shards]
        )
        directories = [None] * len(target_shards)
        directories[np.searchsorted(target_shards, part_id % shards)] = (
            *keys,
            window_counts,
            queried_shards.tobytes(),
        )
        entries = partition_by_shard(
            hashes[is_singleton], target_shards
        ), partition_by_shard(duplicates[run_start_mask(duplicates)], target_shards)
        yield target_shards, np.full(len(target_shards), part_id), *entries, directories


def _merge_and_estimate(sketches: pa.Table) -> Columns:
    (singleton_bytes, offsets), (duplicate_bytes, _) = (
        get_bytes_and_offsets(sketches[name].combine_chunks())
        for name in ("once", "twice")
    )
    hashes = np.concatenate([singleton_bytes, duplicate_bytes]).view(np.uint32)
    counts = np.repeat(
        np.uint32([1, 2]), [len(singleton_bytes) // 4, len(duplicate_bytes) // 4]
    )
    is_unique = count_min(hashes, counts, _CELLS_PER_WINDOW * len(hashes)) == 1
    bitmaps = [
        np.packbits(flags).tobytes()
        for flags in np.split(is_unique, offsets[1:] // 4)[:-1]
    ]
    return sketches["shard"], sketches["part"], bitmaps, sketches["directory"]


def _emit_unique_spans(shards: int, estimates: pa.Table) -> Columns:
    """Convert a part's per-shard bitmaps to spans of unique windows for each document.

    Windows without an estimate are not marked unique, which is always safe.
    """
    if not (directories := estimates["directory"].drop_null().to_pylist()):
        return [], [], []
    id_keys, text_keys, window_counts, queried_shards = directories[0].values()
    queried_shards = np.frombuffer(queried_shards, np.min_scalar_type(shards))
    order = np.argsort(queried_shards, kind="stable")
    bounds = (
        np.searchsorted(queried_shards, estimates["shard"], side, order)
        for side in ("left", "right")
    )
    is_unique = np.zeros(len(queried_shards), bool)
    for start, stop, bitmap in zip(*bounds, estimates["unique"].to_pylist()):
        indices = order[start:stop]
        is_unique[indices] = np.unpackbits(
            np.frombuffer(bitmap, np.uint8), count=len(indices)
        )
    row_indices, spans = flags_to_spans(is_unique, np.array(window_counts))
    row_offsets = np.searchsorted(row_indices, range(len(id_keys) + 1))
    return id_keys, text_keys, pa.LargeListArray.from_arrays(row_offsets, spans)


def _find_unique_windows(
    stretches: list[bytes], buckets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the windows whose text is unique, and the window count of each segment.

    ``buckets`` is unused because identical windows always share a bucket.
    """
    windows, window_counts = [], []
    for segment in stretches:
        starts = list(
            accumulate((len(word) + 1 for word in segment.split()), initial=0)
        )
        windows += [
            segment[start : end - 1] for start, end in zip(starts, starts[width:])
        ]
        window_counts.append(len(starts) - width)
    frequencies = np.fromiter(
        map(Counter(windows).get, windows), np.int64, len(windows)
    )
    return frequencies == 1, np.array(window_counts)
