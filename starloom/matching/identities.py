"""Group ids that refer to the same product or customer.

Instead of generating all pairs of ids that share a match key, each id is linked to the minimum id
for that key. This gives the same connected components with one edge per id.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starloom.functions.sql_text import to_named_columns
from starloom.model.normalized import CUSTOMERS, LOCATIONS, ORDERS
from starloom.model.table import Tables
from starloom.operators.components import connected_components
from starloom.operators.lookups import join_lookup, resolve_surrogate_key
from starloom.operators.staging import checkpoint

_CITY_KEY = ("city", "state", "country")


def _min_id_per_key(
    df: DataFrame, key_columns: Sequence[str], id_column: str
) -> DataFrame:
    return df.groupBy(*key_columns).agg(*to_named_columns(least_id=f"min({id_column})"))


def build_product_groups(df: DataFrame) -> DataFrame:
    """Group product ids that are transitively connected by shared names.

    Blank names, which have no first word to derive a supplier from, never match.
    """
    names = df.selectExpr(
        "product_id", "if(supplier_name IS NULL, NULL, product_name) AS name"
    )
    names = checkpoint(names.distinct())
    products = names.groupBy("product_id").agg(
        *to_named_columns(name_count="count(name)")
    )
    edges = join_lookup(
        names, _min_id_per_key(names, ["name"], "product_id"), ["name"], "inner"
    )
    groups = connected_components(
        products, edges.select("product_id", "least_id"), "product_id"
    )
    return groups.select("product_id", "group_id", "group_size", "name_count")


def customer_groups(tables: Tables) -> DataFrame:
    """Group customers connected by orders to the same city under names within edit distance 1."""
    locations = tables[LOCATIONS]
    cities = resolve_surrogate_key(
        locations, locations.withColumnRenamed("location_id", "town"), _CITY_KEY, "town"
    )
    names = tables[CUSTOMERS].selectExpr(
        "customer_id", "lower(trim(customer_name)) AS name"
    )
    customer_cities = join_lookup(
        tables[ORDERS], cities, ["location_id"], "inner"
    ).select("customer_id", "town")
    customer_cities = checkpoint(
        join_lookup(customer_cities.distinct(), names, ["customer_id"], "inner")
    )
    min_ids = _min_id_per_key(customer_cities, ["town", "name"], "customer_id")
    exact_matches = join_lookup(
        customer_cities, min_ids, ["town", "name"], "inner"
    ).select("customer_id", "least_id")
    edges = exact_matches.union(_link_names_one_edit_apart(min_ids))
    return connected_components(names.select("customer_id"), edges, "customer_id")


def _link_names_one_edit_apart(names: DataFrame) -> DataFrame:
    """Return edges between distinct names in the same city at edit distance 1.

    Each name yields patterns with a wildcard that replaces or is inserted at each position. Two
    names are one edit apart if and only if they share a pattern. Names that share a pattern differ
    only at the wildcard, so the alphabet size bounds the size of each block.
    """
    positions = names.selectExpr("*", "explode(sequence(0, length(name))) AS gap")
    patterns = positions.selectExpr(
        "town",
        "gap",
        "least_id",
        "explode(array(name, overlay(name, '', gap + 1, 1))) AS rest",
    )
    blocks = patterns.groupBy("town", "gap", "rest").agg(
        *to_named_columns(ids="collect_set(least_id)")
    )
    return blocks.filter("size(ids) > 1").selectExpr("explode(ids)", "array_min(ids)")
