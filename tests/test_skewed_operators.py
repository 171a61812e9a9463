"""Test joins, row numbering and pair counts for correctness and partition balance under skew."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    floor,
    lag,
    lit,
    row_number,
    when,
)

from stowline.operators.baskets import find_frequent_pairs
from stowline.operators.joins import skew_aware_join
from stowline.operators.ordering import with_row_number_and_lag, with_global_row_number
from tests.support import (
    assert_same_rows,
    make_df,
    largest_partition_share,
    collect_sorted_rows,
)

pytestmark = pytest.mark.usefixtures("large_table_plans")


def make_skewed_df(spark, hot_key, id_column, offset=0, size=30_000):
    """Build a skewed DataFrame with row IDs in ``id_column``.

    A third of the rows share ``hot_key``, some have a null key, and the rest use row ID + ``offset``.
    """
    row_id = col("id")
    key = when(row_id % 3 == 0, hot_key).when(row_id % 50 != 7, row_id + offset)
    return spark.range(0, size, numPartitions=4).select(
        key.alias("key"), row_id.alias(id_column)
    )


@pytest.mark.parametrize("how", ["inner", "left", "right"])
def test_join_is_correct_and_balanced_with_hot_keys_on_both_sides(spark, how):
    left_df = make_skewed_df(spark, 5002, "a")
    right_df = make_skewed_df(spark, 1, "b", offset=3000)
    joined_df = skew_aware_join(left_df, right_df, "key", how)
    assert_same_rows(joined_df, left_df.join(right_df, "key", how))
    assert (
        largest_partition_share(joined_df)
        < 0.25
        < largest_partition_share(left_df.join(right_df, "key", how))
    )


@pytest.mark.parametrize("hot_key", [None, -1])
def test_left_join_preserves_and_balances_unmatched_hot_key_rows(spark, hot_key):
    left_df = make_skewed_df(spark, hot_key, "a")
    right_df = spark.range(1000).select(col("id").alias("key"))
    joined_df = skew_aware_join(left_df, right_df, "key", "left", unique_right=True)
    assert_same_rows(joined_df, left_df)
    assert largest_partition_share(joined_df) < 0.25


def test_join_with_shared_hot_key_emits_each_match_once(spark):
    left_df = make_skewed_df(spark, 1, "a", size=900)
    right_df = make_skewed_df(spark, 1, "b", size=900)
    assert_same_rows(
        skew_aware_join(left_df, right_df, "key", "left"),
        left_df.join(right_df, "key", "left"),
    )


def test_global_row_number_matches_unpartitioned_window(spark):
    df = make_skewed_df(spark, 9000, "n")
    order_by = [desc_nulls_last("key"), col("n")]
    expected_df = df.withColumn("place", row_number().over(Window.orderBy(*order_by)))
    assert_same_rows(with_global_row_number(df, order_by, "place"), expected_df)


@pytest.mark.parametrize("hot_key", [None, 9000])
def test_row_number_and_lag_match_partitioned_window(spark, hot_key):
    df = make_skewed_df(spark, hot_key, "n").withColumns(
        {"key": floor(col("key") / 700), "value": when(col("n") % 2 == 0, col("n"))}
    )
    window = Window.partitionBy("key").orderBy("n")
    expected_df = df.select("*", row_number().over(window), lag("value").over(window))
    assert_same_rows(
        with_row_number_and_lag(df, ["key"], ["n"], "place", {"before": "value"}),
        expected_df,
    )


def count_pairs_brute_force(rows, min_support):
    baskets = defaultdict(set)
    for basket, item in rows:
        if basket is not None and item is not None:
            baskets[basket].add(item)
    item_counts = Counter(item for items in baskets.values() for item in items)
    pair_counts = Counter(
        pair for items in baskets.values() for pair in combinations(sorted(items), 2)
    )
    return [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_support
    ]


@pytest.mark.parametrize("minimum", [1, 2, 4])
def test_pair_counts_match_brute_force(spark, minimum):
    rng = random.Random(minimum)
    rows = [
        (basket, rng.choice([None, *range(40)]))
        for basket in [None, *range(60)]
        for _ in range(rng.choice([1, 2, 3, 3, 5, 5, 8, 60]))
    ]
    basket_items_df = make_df(spark, "basket int, item int", rows)
    pairs_df = find_frequent_pairs(
        basket_items_df, "basket", "item", minimum, tile_items=4
    )
    assert_same_rows(pairs_df, count_pairs_brute_force(rows, minimum))


def test_pair_counts_scale_to_basket_with_twenty_billion_pairs(spark):
    large_basket_df = spark.range(200_000).select(
        lit(0).alias("basket"), col("id").alias("item")
    )
    small_baskets_df = make_df(
        spark, "basket int, item long", [(1, 5), (1, 6), (2, 5), (2, 6), (2, 7)]
    )
    pairs_df = find_frequent_pairs(
        large_basket_df.union(small_baskets_df), "basket", "item"
    )
    assert collect_sorted_rows(pairs_df) == [
        (5, 6, 3, 3, 3),
        (5, 7, 2, 3, 2),
        (6, 7, 2, 3, 2),
    ]
