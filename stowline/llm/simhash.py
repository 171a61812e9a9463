"""Near-duplicate detection with SimHash: links fingerprints within a small Hamming distance.

Fingerprints are deduplicated before the search, so any number of exact copies costs a single point.
The search is exact (see ``vantage_trees``), and groups are the connected components of its edges.
"""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct
from xxhash import xxh64_intdigest

from stowline.llm.components import with_connected_components
from stowline.llm.documents import KEY_COLUMNS, to_keyed_rows, row_key, select_texts
from stowline.llm.tasks import make_text_udf
from stowline.llm.vantage_trees import find_hamming_edges
from stowline.sources.storage import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_VOTE_BATCH_SIZE = 1 << 15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of ``text`` as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 of more than half the shingles. Words are split on ASCII
    whitespace, and only A-Z is lowercased. A text with fewer than ``shingle_words`` words is a
    single shingle; a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(votes > len(hashes) // 2).view(np.int64).item()


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every input row.

    ``component_id`` is the smallest id in the connected component, and is null only if all its ids
    are null. Null texts are treated as empty, and empty texts are matched like any other.
    Duplicate input rows are preserved.
    """
    groups_df = _assign_groups(docs, shingle_words, max_distance)
    return groups_df.select("doc_id", col("node").alias("fingerprint"), "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, by smallest id, with all its columns."""
    min_key = F.min(struct(isnull("doc_id"), *KEY_COLUMNS)).alias("first")
    groups_df = _assign_groups(docs, shingle_words, max_distance)
    canonical_keys_df = groups_df.groupBy("root").agg(min_key).select("first.*")
    canonical_df = to_keyed_rows(docs).join(
        canonical_keys_df.hint("shuffle_hash"), KEY_COLUMNS, "left_semi"
    )
    return canonical_df.dropDuplicates(KEY_COLUMNS).select("row.*")


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    simhash_udf = make_text_udf(
        docs.sparkSession, partial(_compute_fingerprints, shingle_words), "bigint"
    )
    node = simhash_udf(col("text").cast("binary")).alias("node")
    fingerprints_df = materialize(select_texts(docs).select("doc_id", *row_key(), node))
    nodes_df = materialize(
        fingerprints_df.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    )
    return fingerprints_df.join(
        with_connected_components(nodes_df, find_hamming_edges(nodes_df, max_distance)),
        "node",
    )


def _compute_fingerprints(shingle_words: int, encoded: pa.Array) -> list[int]:
    return [fingerprint(text, shingle_words) for text in encoded.to_pylist()]
