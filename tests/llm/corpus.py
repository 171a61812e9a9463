"""Small corpora for testing the training-data operators. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row key_id key_text node root rank number leaks secrets score cleared offset".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate random text that shares no long passage with text from another seed."""
    rng = random.Random(seed)
    syllables = (
        "an be cho dü el fi gor ha is jé ka lum mo ne or pa qui ra sen tu".split()
    )
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (None, None),
    (None, generate_text(101, 70)),
    (0, generate_text(102, 70)),
    *[(4, generate_text(103, 60))] * 2,
    (4, generate_text(104, 60)),
    (
        -(2**63),
        "ÉCOLE Straße İ 中文 \U0001f600 e\u0301 a\u00a0b \x00 <|endoftext|> it's  \u3000x",
    ),
    (2**63 - 1, "x" * 30_000),
    (5, generate_text(105, 60_000)),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, with extra columns to test name collisions."""
    docs_df = make_df(spark, "doc_id bigint, text string", rows).repartition(
        num_partitions
    )
    return docs_df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def find_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[frozenset[int]]:
    """Return the connected component of each node in ``range(num_nodes)``."""
    components = [frozenset({node}) for node in range(num_nodes)]
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            for member in merged:
                components[member] = merged
    return components


def min_non_null(ids: Iterable[int | None]) -> int | None:
    """Return the smallest non-null ID, or None if there is none, like SQL's ``min``."""
    return min((value for value in ids if value is not None), default=None)
