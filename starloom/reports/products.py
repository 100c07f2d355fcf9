"""Sales and profitability reports by product, supplier and discount."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.sql_text import to_named_columns
from starloom.functions.totals import MONEY, money_sum, ratio
from starloom.model.normalized import ORDER_LINES
from starloom.model.table import Tables
from starloom.operators.lookups import join_lookup
from starloom.operators.ordering import running_totals
from starloom.operators.staging import checkpoint
from starloom.plans.dimensions import categorized_products, product_details
from starloom.reports.sales import MONEY_TOTALS, join_order_details, sold_lines

# A product gets the first class whose threshold exceeds the cumulative sales percentage of
# all higher-ranked products.
ABC_CLASSES = {"A": 80, "B": 95}


def _product_totals(tables: Tables, **group_exprs: str) -> DataFrame:
    """Aggregate sales by product ID and any additional ``group_exprs``.

    Unknown products are not filtered out; callers do that with a join on the smaller result.
    """
    lines = join_lookup(
        tables[ORDER_LINES], join_order_details(tables), ["order_id"], "inner"
    )
    agg_exprs = to_named_columns(**MONEY_TOTALS, total_quantity="sum(quantity)")
    return lines.groupBy("product_id", *to_named_columns(**group_exprs)).agg(*agg_exprs)


def best_sellers(tables: Tables, top: int = 10) -> DataFrame:
    """Return the best-selling products for each country and year.

    Spark also applies the rank limit before the shuffle, so no task sorts all rows for a country.
    """
    totals = _product_totals(tables, country="country", order_year="year(order_date)")
    rank_window = (
        "OVER (PARTITION BY country, order_year ORDER BY total_sales DESC, product_id)"
    )
    ranked = join_lookup(
        totals, categorized_products(tables), ["product_id"], "inner"
    ).selectExpr(
        "country",
        "order_year",
        f"row_number() {rank_window} AS sales_rank",
        "product_id",
        "product_name",
        "total_sales",
        "total_profit",
        "total_quantity",
    )
    return ranked.filter(f"sales_rank <= {top}")


def supplier_scores(tables: Tables) -> DataFrame:
    """Return sold and unprofitable product counts and share of sales per category and supplier."""
    agg_exprs = to_named_columns(
        products="count(*)",
        losing_products="count_if(total_profit < 0)",
        total_sales=money_sum("total_sales"),
        total_profit=money_sum("total_profit"),
    )
    product_sales = _product_totals(tables).join(product_details(tables), "product_id")
    scores = checkpoint(
        product_sales.groupBy("category", "supplier_name").agg(*agg_exprs)
    )
    category_totals = scores.groupBy("category").agg(
        *to_named_columns(category_sales="sum(total_sales)")
    )
    return join_lookup(scores, category_totals, ["category"]).selectExpr(
        *scores.columns, f"{ratio('total_sales', 'category_sales')} AS category_share"
    )


def discount_margins(tables: Tables) -> DataFrame:
    """Return the unprofitable line count and profit margin per sub-category and discount."""
    agg_exprs = to_named_columns(
        line_count="count(*)", loss_lines="count_if(profit < 0)", **MONEY_TOTALS
    )
    totals = (
        sold_lines(tables)
        .groupBy("category", "sub_category", "discount")
        .agg(*agg_exprs)
    )
    return totals.selectExpr("*", f"{ratio('total_profit', 'total_sales')} AS margin")


def abc_classes(tables: Tables) -> DataFrame:
    """Rank products with positive sales and assign ABC classes by cumulative share of sales."""
    product_sales = _product_totals(tables).join(
        categorized_products(tables), "product_id", "left_semi"
    )
    ranked = running_totals(
        product_sales.filter("total_sales > 0").select("product_id", "total_sales"),
        [F.desc("total_sales"), "product_id"],
        sales_rank="1",
        cumulative="total_sales",
    )
    when_clauses = " ".join(
        f"WHEN (cumulative - total_sales) * 100 < all_sales * {percent} THEN '{name}'"
        for name, percent in ABC_CLASSES.items()
    )
    return ranked.withColumn(
        "all_sales", ranked.selectExpr("sum(total_sales)").scalar()
    ).selectExpr(
        "product_id",
        "sales_rank",
        "total_sales",
        f"CAST(cumulative AS {MONEY}) AS cumulative_sales",
        f"{ratio('cumulative', 'all_sales')} AS cumulative_share",
        f"CASE {when_clauses} ELSE 'C' END AS abc_class",
    )
