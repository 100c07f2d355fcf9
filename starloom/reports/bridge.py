"""Price-volume bridge for year-over-year sales changes."""

from pyspark.sql import DataFrame

from starloom.functions.sql_text import to_named_columns
from starloom.functions.totals import MONEY, money_sum
from starloom.model.table import Tables
from starloom.operators.staging import checkpoint
from starloom.reports.sales import sold_lines

# Volume effect: the quantity change at the prior price, in whole cents rounded half away from zero.
# Integer division avoids the double rounding that decimal division would introduce.
_SCALED = "CAST(prior_sales * 100 AS decimal(24,0)) * (quantity - prior_quantity)"
_VOLUME_CENTS = f"(2 * abs({_SCALED}) + prior_quantity) DIV (2 * prior_quantity) * int(sign({_SCALED}))"


def yearly_bridge(tables: Tables) -> DataFrame:
    """Decompose each category's yearly sales change into volume, price, new, lost and other effects.

    For products with a positive quantity in both years, the change is split into a volume effect
    (at the prior price) and a price effect. The change for any remaining product is classified as
    new, lost or, if it sold in both years, other.
    """
    yearly = checkpoint(
        sold_lines(tables)
        .groupBy("category", "product_id", *to_named_columns(year="year(order_date)"))
        .agg(*to_named_columns(sales="sum(sales)", quantity="sum(quantity)"))
    )
    ((min_year, max_year),) = yearly.selectExpr(
        "coalesce(min(year), 0)", "coalesce(max(year), 0)"
    ).collect()
    prior = yearly.selectExpr(
        "category",
        "product_id",
        "year + 1 AS year",
        "sales AS prior_sales",
        "quantity AS prior_quantity",
    )
    products = yearly.join(prior, ["category", "product_id", "year"], "full")
    changes = products.filter(f"year > {min_year} AND year <= {max_year}").selectExpr(
        "*",
        "coalesce(sales, 0) - coalesce(prior_sales, 0) AS change",
        f"if(quantity > 0 AND prior_quantity > 0, CAST({_VOLUME_CENTS} * 0.01 AS {MONEY}), NULL) AS volume",
    )
    amounts = {
        "prior_sales": "prior_sales",
        "total_sales": "sales",
        "volume_effect": "volume",
        "price_effect": "change - volume",
        "new_effect": "if(prior_sales IS NULL, change, NULL)",
        "lost_effect": "if(sales IS NULL, change, NULL)",
        "other_effect": "if(volume IS NULL, sales - prior_sales, NULL)",
    }
    agg_exprs = to_named_columns(
        **{name: money_sum(amount) for name, amount in amounts.items()}
    )
    return changes.groupBy("category", *to_named_columns(order_year="year")).agg(
        *agg_exprs
    )
