"""Suggest categories for new products based on their names."""

from pyspark.sql import DataFrame

from starloom.functions.sql_text import to_named_columns, quoted
from starloom.model.normalized import PRODUCTS
from starloom.model.table import Tables
from starloom.operators.lookups import first_per_key, last_per_key, join_lookup
from starloom.plans.dimensions import categorized_products
from starloom.plans.normalized import FILE_ORDER, FIRST_SEEN_ATTRIBUTES

# Tokenize a name into distinct words, dropping digits (model numbers carry no signal). Every name also gets
# an empty token, a weak prior that selects the most common category when no other word is known.
_LETTERS = quoted(r"\p{L}+")
_WORDS = f"explode(array_union(regexp_extract_all(lower(product_name), {_LETTERS}, 0), array(''))) AS word"

# Pseudocount added to each word's total count to down-weight rare words.
_SMOOTHING = 2


def fit_word_categories(tables: Tables) -> DataFrame:
    """Return the top category pair (``suggests``) and its confidence (``surely``) per word in stored product names."""
    aggregations = to_named_columns(
        suggests="max_by(pair, (products, pair))",
        surely=f"max(products) / (sum(products) + {_SMOOTHING})",
    )
    return (
        categorized_products(tables)
        .selectExpr(_WORDS, "struct(category, sub_category) AS pair")
        .groupBy("word", "pair")
        .agg(*to_named_columns(products="count(*)"))
        .groupBy("word")
        .agg(*aggregations)
    )


def suggest_categories(extract_df: DataFrame, tables: Tables) -> DataFrame:
    """Return the stated and suggested category for each product that is not yet stored.

    Uses weighted voting over the name's words. Confidences are cubed so that one distinctive noun outweighs
    common words such as brand, colour and size. The model is applied with a join, so it can be of any size.
    """
    new_product_words_df = (
        first_per_key(
            extract_df, PRODUCTS.key, FILE_ORDER, FIRST_SEEN_ATTRIBUTES[PRODUCTS]
        )
        .join(tables[PRODUCTS], "product_id", "left_anti")
        .selectExpr("product_id", "category", "sub_category", _WORDS)
    )
    product_cols = ["product_id", "category", "sub_category"]
    votes_df = (
        join_lookup(new_product_words_df, fit_word_categories(tables), ["word"])
        .groupBy(*product_cols, "suggests")
        .agg(*to_named_columns(votes="sum(pow(surely, 3))"))
    )
    return last_per_key(
        votes_df, product_cols, ["votes", "suggests"], ["suggests"]
    ).selectExpr(
        "product_id",
        "category AS stated_category",
        "sub_category AS stated_sub_category",
        "suggests.category AS suggested_category",
        "suggests.sub_category AS suggested_sub_category",
    )
