"""Detect documents that contain benchmark test items, even if reordered or partly rewritten.

A seed index of the items is broadcast and matched against each document to avoid shuffling the
corpus. A benchmark over the broadcast size limit is split into blocks, with one pass per block.
"""

from __future__ import annotations

import math
from functools import partial, reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from stowline.llm.documents import KEY_COLUMNS, to_keyed_rows, row_key, sanitize_text
from stowline.llm.tasks import make_text_udf
from stowline.llm.tiling import Leak, SeedIndex
from stowline.operators.rowwise import repartition_if_small
from stowline.sources.storage import materialize

MIN_MATCH = 4
MIN_COVERAGE = 0.5
# Bytes of benchmark text per broadcast. The resulting index is about five times as large.
BLOCK_BYTES = 16 << 20

_TILES_TYPE = "array<struct<item_start int, text_start int, length int>>"
_LEAKS_TYPE = f"array<struct<item_id bigint, coverage double, tiles {_TILES_TYPE}>>"


def with_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``leaks``: the items found in each full text, with their tiles, sorted by ``item_id``.

    ``benchmark_df`` has ``item_id`` and ``text``. An item leaks if tiles (matching spans) of at
    least ``min_match`` words cover ``min_coverage`` of its words. Null or empty texts, items
    shorter than ``min_match`` and an empty benchmark produce no leaks. Duplicate items count once,
    duplicate documents are preserved, and ids on either side may be null.
    """
    spark = docs_df.sparkSession
    items_df = benchmark_df.select(
        col("item_id").cast("bigint"), sanitize_text()
    ).where("text != ''")
    total_bytes = items_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_blocks = max(1, math.ceil(total_bytes / block_bytes))

    def broadcast_index(block: int) -> Broadcast[SeedIndex]:
        block_df = items_df.where(
            pmod(xxhash64("item_id", "text"), num_blocks) == block
        ).distinct()
        return spark.sparkContext.broadcast(SeedIndex(block_df.collect(), min_match))

    def detect_leaks(seeds: Broadcast[SeedIndex]) -> Column:
        return make_text_udf(
            spark, partial(_find_leaks, seeds, min_coverage), _LEAKS_TYPE
        )(sanitize_text())

    def find_block_leaks(block: int) -> DataFrame:
        seeds = broadcast_index(block)
        leaks_df = materialize(
            repartition_if_small(docs_df).select(
                *row_key(), explode(detect_leaks(seeds)).alias("leak")
            )
        )
        seeds.destroy()
        return leaks_df

    if num_blocks == 1:
        return repartition_if_small(docs_df).withColumn(
            "leaks", sort_array(detect_leaks(broadcast_index(0)))
        )
    leaks_df = reduce(DataFrame.unionByName, map(find_block_leaks, range(num_blocks)))
    doc_leaks_df = leaks_df.groupBy(*KEY_COLUMNS).agg(
        sort_array(collect_set("leak")).alias("leaks")
    )
    row = col("row").withField("leaks", coalesce("leaks", array().cast(_LEAKS_TYPE)))
    return (
        to_keyed_rows(docs_df)
        .join(doc_leaks_df, KEY_COLUMNS, "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Drop documents that leak a benchmark item, preserving all input columns."""
    wrapped_df = docs_df.select("doc_id", "text", struct("*").alias("row"))
    annotated_df = with_leaks(wrapped_df, benchmark_df, min_match, min_coverage)
    return annotated_df.where(size("leaks") == 0).select("row.*")


def _find_leaks(
    seeds: Broadcast[SeedIndex], min_coverage: float, texts: pa.Array
) -> list[list[Leak]]:
    return [seeds.value.leaks(text, min_coverage) for text in texts.to_pylist()]
