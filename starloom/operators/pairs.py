"""Co-occurrence counts for item pairs across baskets, without exploding oversized baskets.

A basket of n items has about n^2/2 pairs, and nearly all pairs in an oversized basket occur nowhere
else, so only regular baskets are exploded. Oversized baskets contribute in two ways, which keeps the
counts exact: they add to the counts of pairs found elsewhere, and every pair in the intersection of
two oversized baskets is itself a frequent pair.
"""

from pyspark.sql import DataFrame

from starloom.functions.sql_text import to_named_columns
from starloom.operators.lookups import anti_join, join_lookup
from starloom.operators.staging import checkpoint

# Baskets up to this size are always exploded, and intersections are split into tiles of about this size.
MAX_REGULAR_BASKET_SIZE = 256


def find_frequent_pairs(
    basket_items: DataFrame, max_regular_size: int = MAX_REGULAR_BASKET_SIZE
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` that occur in at least two baskets, with the count as ``shared``.

    ``basket_items`` must be materialized and contain distinct rows of ``basket`` and ``item``.
    """
    basket_sizes = basket_items.groupBy("basket").agg(
        *to_named_columns(size="count(*)")
    )
    large_baskets = checkpoint(basket_sizes.filter(f"size > {max_regular_size}"))
    histogram = large_baskets.groupBy("size").count().collect()
    if not histogram:
        return _count_basket_pairs(basket_items).filter("shared > 1")
    oversized_baskets = large_baskets.filter(
        f"size > {_find_break_even_size(histogram)}"
    )
    # Collect each item's oversized baskets. Their number is below the size of any oversized basket.
    item_baskets = join_lookup(
        basket_items, oversized_baskets.select("basket"), ["basket"], "left_semi"
    )
    item_baskets = checkpoint(
        item_baskets.groupBy("item").agg(
            *to_named_columns(huge="sort_array(collect_list(basket))")
        )
    )
    pairs = (
        _count_basket_pairs(anti_join(basket_items, oversized_baskets, ["basket"]))
        .union(
            _find_large_basket_pairs(item_baskets, max_regular_size).selectExpr(
                "*", "0L"
            )
        )
        .groupBy("item_a", "item_b")
        .agg(*to_named_columns(shared="sum(shared)"))
    )
    for side in "ab":
        pairs = join_lookup(
            pairs, item_baskets.toDF(f"item_{side}", f"huge_{side}"), [f"item_{side}"]
        )
    oversized_count_sql = "coalesce(array_size(array_intersect(huge_a, huge_b)), 0)"
    return pairs.selectExpr(
        "item_a", "item_b", f"shared + {oversized_count_sql} AS shared"
    ).filter("shared > 1")


def _find_break_even_size(histogram: list[tuple[int, int]]) -> int:
    """Return the size threshold above which there are fewer baskets than items per basket.

    Above it, generating basket pairs per item is cheaper than generating item pairs per basket.
    """
    basket_count = 0
    for size, count in sorted(histogram, reverse=True):
        basket_count += count
        if basket_count >= size:
            return size
    return 0


def _explode_pairs(
    df: DataFrame, array_column: str, first_column: str, second_column: str
) -> DataFrame:
    """Explode a sorted array column into one row per pair of elements."""
    remaining_sql = f"slice({array_column}, _place + 2, size({array_column}))"
    return (
        df.selectExpr("*", f"posexplode({array_column}) AS (_place, {first_column})")
        .selectExpr("*", f"explode({remaining_sql}) AS {second_column}")
        .drop(array_column, "_place")
    )


def _count_basket_pairs(basket_items: DataFrame) -> DataFrame:
    baskets = basket_items.groupBy("basket").agg(
        *to_named_columns(items="sort_array(collect_list(item))")
    )
    pairs = _explode_pairs(baskets.select("items"), "items", "item_a", "item_b")
    return pairs.groupBy("item_a", "item_b").agg(*to_named_columns(shared="count(*)"))


def _find_large_basket_pairs(item_baskets: DataFrame, tile_size: int) -> DataFrame:
    """Return the item pairs shared by two oversized baskets. Tiling spreads each intersection across tasks."""
    basket_pair_key = ["basket_a", "basket_b"]
    shared_items = _explode_pairs(item_baskets, "huge", *basket_pair_key)
    tile_counts = shared_items.groupBy(*basket_pair_key).agg(
        *to_named_columns(tiles=f"ceil(count(*) / {tile_size})")
    )
    tiles = checkpoint(
        join_lookup(shared_items, tile_counts, basket_pair_key, "inner")
        .selectExpr("*", "pmod(xxhash64(item), tiles) AS tile")
        .groupBy(*basket_pair_key, "tiles", "tile")
        .agg(*to_named_columns(items="collect_list(item)"))
    )
    left_tiles = tiles.selectExpr(
        *basket_pair_key, "items", "explode(sequence(tile, tiles - 1)) AS tile"
    )
    right_tiles = tiles.selectExpr(*basket_pair_key, "tile", "items AS partners")
    return (
        left_tiles.join(right_tiles, [*basket_pair_key, "tile"])
        .hint("rebalance")
        .selectExpr("explode(items) AS item", "partners")
        .selectExpr("item", "explode(partners) AS partner")
        .filter("item != partner")
        .selectExpr(
            "least(item, partner) AS item_a", "greatest(item, partner) AS item_b"
        )
    )
