"""Market basket analysis. A basket is the set of distinct items in one order."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame

from starloom.functions.sql_text import to_named_columns
from starloom.model.normalized import ORDER_LINES
from starloom.model.table import Tables
from starloom.operators.lookups import join_lookup
from starloom.operators.pairs import find_frequent_pairs
from starloom.operators.staging import checkpoint, shuffle_partitions
from starloom.reports.sales import categorized_lines


def product_pairs(tables: Tables) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with their lift."""
    lines = tables[ORDER_LINES].selectExpr("order_id AS basket", "product_id AS item")
    basket_items = checkpoint(lines.distinct())
    item_counts = basket_items.groupBy("item").count()
    pairs = find_frequent_pairs(basket_items).toDF(
        "product_a", "product_b", "orders_both"
    )
    for side in "ab":
        join_key = f"product_{side}"
        pairs = join_lookup(
            pairs, item_counts.toDF(join_key, f"orders_{side}"), [join_key], "inner"
        )
    return pairs.withColumn(
        "baskets", basket_items.selectExpr("count(DISTINCT basket)").scalar()
    ).selectExpr(
        "product_a",
        "product_b",
        "orders_both",
        "orders_a",
        "orders_b",
        "double(orders_both) * baskets / (double(orders_a) * orders_b) AS lift",
    )


def category_sets(
    tables: Tables, min_share: Fraction = Fraction(2, 1000), min_orders: int = 5
) -> DataFrame:
    """Find frequent sub-category itemsets of any size that meet ``min_share`` and ``min_orders``.

    Items are deduplicated, so the number of sub-categories bounds basket size even for large orders.
    """
    agg_exprs = to_named_columns(
        items="collect_set(concat(category, '/', sub_category))"
    )
    baskets = checkpoint(
        categorized_lines(tables).groupBy("order_id").agg(*agg_exprs).drop("order_id")
    )
    basket_count = baskets.count()
    min_count = max(min_orders, math.ceil(basket_count * min_share))
    # Subtract 0.5 so that floating-point rounding of the support cannot shift the count threshold.
    min_support = min(1.0, (min_count - 0.5) / max(basket_count, 1))
    num_partitions = shuffle_partitions(baskets.sparkSession)
    itemsets = (
        FPGrowth(minSupport=min_support, numPartitions=num_partitions)
        .fit(baskets)
        .freqItemsets
    )
    return itemsets.filter(f"freq >= {min_count}").selectExpr(
        "array_join(sort_array(items), '|') AS labels",
        "size(items) AS set_size",
        "freq AS order_count",
        f"freq / {max(basket_count, 1)} AS support",
    )
