"""Find near-duplicate embeddings using cross-polytope LSH and exact cosine verification.

Identical vectors are deduplicated first and weighted by their count. A pair is verified only in
the first hash table where it collides, so tasks can return counts and a spanning forest instead of
pairs. A skewed cell is split into slices, with one task per slice pair; no candidate is dropped.

A large cluster of near duplicates would make that quadratic. Its members are instead verified
against their centre (see ``tight_balls``) and their link counts come from an aggregation, so its
slices are compared only with slices from outside the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain, starmap

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    exists,
    explode,
    forall,
    get,
    greatest,
    least,
    lit,
    map_from_entries,
    mode,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from stowline.llm.arrays import chunk_by_size, concat_ranges
from stowline.llm.components import UnionFind, with_connected_components
from stowline.llm.cross_polytope import (
    AXIS_BITS,
    CrossPolytopeIndex,
    collide,
    probes,
    normalize_vectors,
)
from stowline.llm.tasks import Columns, map_batches, map_groups
from stowline.llm.tight_balls import UNASSIGNED, Balls
from stowline.operators.rowwise import repartition_if_small
from stowline.sources.storage import materialize

THRESHOLD = 0.95
RECALL = 0.999
SLICE_SIZE = 4096
# Sample size for detecting large clusters. Clusters the sample misses are verified pairwise.
SAMPLE_VECTORS = 2048

_MIN_SAMPLE_HITS = 4
_CELLS_PER_SLICE = 8
_VALUES_PER_BLOCK = 1 << 21


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Return ``n_links`` and ``component_id`` for each (``vec_id``, ``embedding``) row.

    Pairs below the cosine similarity ``threshold`` are never linked, and a pair exactly at it is
    found with probability ``recall``. Each component is identified by its smallest id. Vectors
    that are null, empty or zero, or contain a null or non-finite value, have no links. Vectors of
    different dimensions are never linked. Duplicate rows count as separate vectors. Ids may be
    null; other columns are ignored.
    """
    vector = col("embedding")
    vectors_df = embeddings.select(
        col("vec_id").cast("bigint"), vector, _digest(vector).alias("digest")
    )
    distinct_df = materialize(
        vectors_df.where(_is_valid_vector(vector))
        .groupBy("digest")
        .agg(
            any_value(vector).alias("vector"),
            count("*").alias("weight"),
            F.min("vec_id").alias("first_id"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    num_vectors, dimension = distinct_df.agg(
        count("*"), mode(size("vector"), True)
    ).first()
    index = CrossPolytopeIndex.sized_for(
        num_vectors, dimension or 1, slice_size / 2, threshold, recall
    )
    balls = _find_dense_balls(
        distinct_df, num_vectors, dimension, threshold, slice_size
    )
    hashed_df = _assign_buckets(distinct_df, index, balls)
    edges_df = materialize(
        map_groups(
            _build_tiles(hashed_df, num_vectors, index, slice_size),
            ["table", "cell", "dimension", "low", "high"],
            partial(_verify_candidates, threshold, index.probes),
            "node bigint, root bigint, links bigint",
        ).union(_link_within_balls(hashed_df))
    )
    components_df = materialize(
        with_connected_components(distinct_df.drop("vector"), edges_df)
        .join(
            edges_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .selectExpr(
            "digest", "weight - 1 + coalesce(links, 0) AS n_links", "component_id"
        )
    )
    valid_df = vectors_df.where(_is_valid_vector(vector)).join(components_df, "digest")
    invalid_df = vectors_df.where(~_is_valid_vector(vector)).selectExpr(
        "vec_id", "0L", "vec_id"
    )
    return valid_df.select("vec_id", "n_links", "component_id").union(invalid_df)


def _is_valid_vector(vector: Column) -> Column:
    all_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return (all_finite & exists(vector, lambda value: value != 0)).eqNullSafe(True)


def _digest(vector: Column) -> Column:
    """Hash the vector to a 128-bit key, so its values are shuffled only where needed."""
    return struct(xxhash64(vector).alias("high"), xxhash64(lit(1), vector).alias("low"))


def _find_dense_balls(
    distinct_df: DataFrame,
    num_vectors: int,
    dimension: int | None,
    threshold: float,
    slice_size: int,
) -> Balls:
    """Build balls around clusters estimated, from a bounded sample, to exceed one slice."""
    fraction = SAMPLE_VECTORS / max(num_vectors, SAMPLE_VECTORS)
    sample = []
    if num_vectors > slice_size:
        same_dimension_df = distinct_df.select("vector").where(
            size("vector") == dimension
        )
        sample = (
            same_dimension_df.sample(fraction, seed=1)
            .limit(SAMPLE_VECTORS)
            .toArrow()["vector"]
        )
    unit_vectors = (
        normalize_vectors(_to_matrix(sample.combine_chunks()))
        if len(sample)
        else np.zeros((0, 1))
    )
    return Balls.around_crowds(
        unit_vectors, threshold, max(_MIN_SAMPLE_HITS, slice_size * fraction)
    )


def _assign_buckets(
    distinct_df: DataFrame, index: CrossPolytopeIndex, balls: Balls
) -> DataFrame:
    """Add each vector's ``buckets`` across all hash tables and its ``ball`` assignment."""
    vectors_df = repartition_if_small(distinct_df).select("node", "weight", "vector")
    schema = f"{vectors_df.schema.toDDL()}, buckets array<bigint>, ball bigint"
    broadcast_balls = distinct_df.sparkSession.sparkContext.broadcast(balls)
    return materialize(
        map_batches(vectors_df, partial(_hash_vectors, index, broadcast_balls), schema)
    )


def _link_within_balls(hashed_df: DataFrame) -> DataFrame:
    """Link all members of each ball. The broadcast totals are bounded by the sample size."""
    members_df = hashed_df.where(col("ball") != UNASSIGNED)
    totals_df = members_df.groupBy("ball").agg(
        F.min("node").alias("root"), F.sum("weight").alias("size")
    )
    return members_df.join(broadcast(totals_df), "ball").selectExpr(
        "node", "root", "size - weight"
    )


def _build_tiles(
    hashed_df: DataFrame, num_vectors: int, index: CrossPolytopeIndex, slice_size: int
) -> DataFrame:
    """Replicate each vector per hash table and slice to compare, with its buckets up to that table.

    Small cells are merged to reduce per-call overhead; their buckets still separate them. In a
    skewed cell each ball gets its own slices, numbered ``ball << 32 | part``.
    """
    table = col("table")
    num_cells = 1 + num_vectors * _CELLS_PER_SLICE // slice_size
    cell = shiftright(get("buckets", table * index.probes), AXIS_BITS)
    assigned_df = (
        hashed_df.withColumn("table", explode(sequence(lit(0), lit(index.tables - 1))))
        .withColumn("cell", pmod(xxhash64(cell), lit(num_cells)))
        .withColumn("buckets", F.slice("buckets", 1, (table + 1) * index.probes))
    )
    slices_per_ball = collect_list(struct("ball", ceil(col("count") / slice_size)))
    skewed_cells_df = materialize(
        assigned_df.groupBy("table", "cell", "ball")
        .count()
        .groupBy("table", "cell")
        .agg(
            F.sum("count").alias("size"),
            map_from_entries(slices_per_ball).alias("slices"),
        )
        .where(col("size") > slice_size)
    )
    slice_counts = col("slices")
    own_ball = col("own")
    other_ball = col("facing")
    return (
        assigned_df.join(skewed_cells_df, ["table", "cell"], "left")
        .withColumn(
            "own", when(slice_counts.isNull(), UNASSIGNED).otherwise(col("ball"))
        )
        .withColumn("slices", coalesce(slice_counts, create_map(own_ball, lit(1))))
        .withColumn(
            "slice",
            shiftleft(own_ball, 32) + pmod(xxhash64("node"), slice_counts[own_ball]),
        )
        .select("*", explode(slice_counts).alias("facing", "parts"))
        .where((own_ball != other_ball) | (own_ball == UNASSIGNED))
        .withColumn("other", explode(sequence(lit(0), col("parts") - 1)))
        .withColumn("other", shiftleft(other_ball, 32) + col("other"))
        .withColumns(
            {"low": least("slice", "other"), "high": greatest("slice", "other")}
        )
        .withColumn("dimension", size("vector"))
        .drop("size", "slices", "own", "facing", "parts", "other")
    )


def _to_matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy().reshape(len(rows), -1)


def _hash_vectors(
    index: CrossPolytopeIndex,
    balls: Broadcast[Balls],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    for batch in batches:
        dimensions = batch["vector"].value_lengths().to_numpy()
        for dimension in np.unique(dimensions):
            sub_batch = batch.filter(dimensions == dimension)
            unit_vectors = normalize_vectors(_to_matrix(sub_batch["vector"]))
            buckets = index.buckets(unit_vectors)
            bucket_lists = pa.FixedSizeListArray.from_arrays(
                buckets.ravel(), buckets[0].size
            )
            yield *sub_batch.columns, bucket_lists, balls.value.of(unit_vectors)


def _verify_candidates(threshold: float, probed: int, tile: pa.Table) -> Columns:
    """Return each node with new links in this tile, its local root, and those links' total weight."""
    nodes, weights, balls = (
        tile[name].to_numpy() for name in ("node", "weight", "ball")
    )
    unit_vectors = normalize_vectors(_to_matrix(tile["vector"].combine_chunks()))
    buckets = _to_matrix(tile["buckets"].combine_chunks()).reshape(
        len(tile), -1, probed
    )
    sides = np.where(balls == UNASSIGNED, -np.arange(len(tile)), balls)
    low, high = (
        np.flatnonzero(np.equal(tile["slice"], tile[name])) for name in ("low", "high")
    )
    slice_pairs = (
        [(low, low)]
        if tile["low"][0] == tile["high"][0]
        else [(low, high), (high, low)]
    )
    find_pairs = partial(
        _find_new_candidate_pairs,
        buckets,
        sides,
        max(1, _VALUES_PER_BLOCK // unit_vectors.shape[1]),
    )
    union_find = UnionFind(len(tile))
    link_counts = np.zeros(len(tile), np.int64)
    for left, right in chain.from_iterable(starmap(find_pairs, slice_pairs)):
        is_similar = np.vecdot(unit_vectors[left], unit_vectors[right]) >= threshold
        left, right = left[is_similar], right[is_similar]
        np.add.at(link_counts, left, weights[right])
        np.add.at(link_counts, right, weights[left])
        union_find.link(left, right)
    linked_rows = np.flatnonzero(link_counts)
    return (
        nodes[linked_rows],
        nodes[union_find.roots(linked_rows)],
        link_counts[linked_rows],
    )


def _find_new_candidate_pairs(
    buckets: np.ndarray,
    sides: np.ndarray,
    at_a_time: int,
    seekers: np.ndarray,
    sought: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield unique pairs with different ``sides`` whose first collision is in the last hash table."""
    *earlier_tables, current_table = np.ascontiguousarray(buckets.swapaxes(0, 1))
    targets = sought[np.argsort(current_table[sought, 0])]
    probe_buckets = current_table[seekers].ravel()
    starts, stops = (
        np.searchsorted(current_table[targets, 0], probe_buckets, side)
        for side in ("left", "right")
    )
    seekers = np.repeat(seekers, current_table.shape[1])
    sizes = stops - starts
    for chunk in chunk_by_size(sizes, at_a_time):
        left = np.repeat(seekers[chunk], sizes[chunk])
        right = targets[concat_ranges(starts[chunk], sizes[chunk])]
        is_duplicate = (left > right) & probes(
            current_table[right], current_table[left]
        )
        is_new = (sides[left] != sides[right]) & ~is_duplicate
        for table in earlier_tables:
            left, right = left[is_new], right[is_new]
            is_new = ~collide(table[left], table[right])
        yield left[is_new], right[is_new]
