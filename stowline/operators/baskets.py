"""Exact co-occurrence counts for items in baskets, such as products in orders.

Pair generation is quadratic in basket size, so only baskets up to a size limit are fully expanded.
Most pairs in a larger basket occur nowhere else and are pruned by prefix filtering (Chaudhuri,
Ganti and Kaushik, ICDE 2006): each item's ``minimum - 1`` largest baskets form its suffix and the
rest its prefix. Two items with ``minimum`` common baskets must share one in both prefixes, so only
prefixes generate candidate pairs. Suffixes are looked up to complete the candidates' counts.

Each item is also paired with itself, which gives its basket count in the same pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
)

from stowline.operators.joins import skew_aware_join
from stowline.operators.ordering import top_n_per_group
from stowline.sources.sizing import get_shuffle_partitions
from stowline.sources.storage import materialize

ITEMS_PER_TILE = 256

_BASKET_ITEM_COLUMNS = ["basket", "item"]
_PAIR_COLUMNS = ["item_a", "item_b"]


def find_frequent_pairs(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    minimum: int = 2,
    tile_items: int = ITEMS_PER_TILE,
) -> DataFrame:
    """Return the item pairs (``item_a < item_b``) that co-occur in at least ``minimum`` baskets.

    ``together`` is the co-occurrence count; ``baskets_a`` and ``baskets_b`` are per-item totals.
    Duplicate rows and rows with a null are ignored. Baskets of all sizes are counted.
    """
    if minimum < 1:
        raise ValueError("the minimum must be at least 1")
    basket_items = df.select(basket_col, item_col).toDF(*_BASKET_ITEM_COLUMNS).dropna()
    large_baskets = materialize(
        _compute_basket_sizes(basket_items).where(col("size") > tile_items)
    )
    if large_baskets.isEmpty():
        counts = _count_pairs(_explode_item_pairs(_collect_item_sets(basket_items)))
    else:
        with_sizes = skew_aware_join(
            basket_items, large_baskets, "basket", "left", unique_right=True
        )
        counts = _count_with_large_baskets(with_sizes, minimum, tile_items)
    frequent = materialize(counts.where(col("together") >= minimum))

    is_self_pair = col("item_a") == col("item_b")
    pairs = frequent.where(~is_self_pair)
    totals = frequent.where(is_self_pair).drop("item_b")
    for key, total_col in (("item_a", "baskets_a"), ("item_b", "baskets_b")):
        pairs = skew_aware_join(
            pairs, totals.toDF(key, total_col), key, "left", unique_right=True
        )
    return pairs.select(*_PAIR_COLUMNS, "together", "baskets_a", "baskets_b")


def _count_with_large_baskets(
    basket_items: DataFrame, minimum: int, tile_items: int
) -> DataFrame:
    """Return exact counts for pairs that can reach ``minimum``. ``size`` is null for small baskets."""
    is_large = col("size").isNotNull()
    large_basket_items = materialize(basket_items.where(is_large).distinct())
    largest = top_n_per_group(
        large_basket_items, ["item"], [desc("size"), "basket"], minimum - 1, "nth"
    )
    suffix = materialize(largest.select(_BASKET_ITEM_COLUMNS))
    prefix = materialize(
        large_basket_items.select(_BASKET_ITEM_COLUMNS).join(
            suffix, _BASKET_ITEM_COLUMNS, "left_anti"
        )
    )

    small_basket_pairs = _explode_item_pairs(
        _collect_item_sets(basket_items.where(~is_large))
    )
    candidates = materialize(
        _count_pairs(
            small_basket_pairs.union(_generate_tiled_pairs(prefix, tile_items))
        )
    )

    def find_suffix_matches(
        suffix_col: str, other_col: str, other_items: DataFrame
    ) -> DataFrame:
        probes = skew_aware_join(
            candidates.select(_PAIR_COLUMNS),
            suffix.toDF("basket", suffix_col),
            suffix_col,
        )
        matches = probes.join(
            other_items.toDF("basket", other_col), ["basket", other_col], "semi"
        )
        return matches.select(*_PAIR_COLUMNS, lit(1))

    # A basket in both items' suffixes matches only the first lookup, so it is counted once.
    suffix_counts = find_suffix_matches(
        "item_a", "item_b", large_basket_items.select(_BASKET_ITEM_COLUMNS)
    )
    suffix_counts = suffix_counts.union(find_suffix_matches("item_b", "item_a", prefix))
    return (
        candidates.union(suffix_counts)
        .groupBy(_PAIR_COLUMNS)
        .agg(F.sum("together").alias("together"))
    )


def _generate_tiled_pairs(basket_items: DataFrame, tile_items: int) -> DataFrame:
    """Generate item pairs within and across each basket's tiles, spreading the work over tasks."""
    tile_count = ceil(col("size") / tile_items).cast("int")
    tiled = skew_aware_join(
        basket_items, _compute_basket_sizes(basket_items), "basket", unique_right=True
    ).withColumns({"tiles": tile_count, "tile": pmod(F.hash("item"), tile_count)})
    tiles = _collect_item_sets(tiled, "tiles", "tile")
    cross_tile_pairs = (
        tiles.withColumn("partner", explode(sequence(lit(0), col("tiles") - 1)))
        .where(col("partner") != col("tile"))
        .withColumn("meeting", sort_array(array("tile", "partner")))
        .repartition(
            get_shuffle_partitions(basket_items.sparkSession), "basket", "meeting"
        )
        .groupBy("basket", "meeting")
        .agg(collect_list("items").alias("sides"))
        .select(explode(get("sides", 0)).alias("one"), get("sides", 1).alias("others"))
        .select("one", explode("others").alias("other"))
        .select(least("one", "other"), greatest("one", "other"))
    )
    return _explode_item_pairs(tiles).union(cross_tile_pairs)


def _compute_basket_sizes(basket_items: DataFrame) -> DataFrame:
    return basket_items.groupBy("basket").agg(count("*").alias("size"))


def _collect_item_sets(basket_items: DataFrame, *tile_cols: str) -> DataFrame:
    return basket_items.groupBy("basket", *tile_cols).agg(
        collect_set("item").alias("items")
    )


def _explode_item_pairs(item_sets: DataFrame) -> DataFrame:
    return (
        item_sets.select(explode("items").alias("item_a"), "items")
        .select("item_a", explode("items").alias("item_b"))
        .where(col("item_a") <= col("item_b"))
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(_PAIR_COLUMNS).agg(count("*").alias("together"))
