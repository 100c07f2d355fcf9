"""Estimate shipping costs that are missing from an extract and would otherwise be loaded as 0."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from starloom.functions.cells import null_if_infinite, parse_number
from starloom.functions.sql_text import to_named_columns
from starloom.model.normalized import ORDER_LINES, ORDERS, SHIPPERS
from starloom.model.table import Tables
from starloom.operators.lookups import join_lookup, with_parents
from starloom.operators.staging import checkpoint
from starloom.plans.cleaning import loadable_rows

_NUMERIC_FEATURES = {
    "log_sales": "log1p(abs(sales))",
    "log_quantity": "log1p(abs(double(quantity)))",
    "rebate": "asinh(discount)",
    # Missing-value indicator: unparseable sales are stored as 0, which says nothing about the shipment.
    "sales_unknown": "double(sales = 0)",
}
_CATEGORICAL_FEATURES = {
    "mode": "ship_mode",
    "priority": "order_priority",
    "service": "ship_mode || order_priority",
}

# Number of bins per unit when quantizing numeric features for training.
_STEPS = 20


def estimate_costs(raw_df: DataFrame, tables: Tables) -> DataFrame:
    """Return each loadable row's stated cost, if any, and an estimate fitted on the stored order lines.

    Shipping rates are multiplicative, so log cost is fitted by least squares. Lines within a few percent
    of each other are binned and averaged first, giving the solver a small weighted table. Features grow
    at most logarithmically, so the estimate is a power law that stays finite for any row.
    """
    orders_df = with_parents(tables[ORDERS], tables, [SHIPPERS])
    labelled_df = join_lookup(
        tables[ORDER_LINES].filter("shipping_cost > 0"), orders_df, ORDERS.key, "inner"
    )
    binned_features = {
        name: f"rint({expr} * {_STEPS}) / {_STEPS}"
        for name, expr in _NUMERIC_FEATURES.items()
    }
    train_df = checkpoint(
        _build_features(labelled_df, binned_features, "shipping_cost")
        .groupBy(*_NUMERIC_FEATURES, "cheapness", *_CATEGORICAL_FEATURES)
        .agg(*to_named_columns(label="avg(ln(shipping_cost))", weight="count(*)"))
    )
    ((min_log_cost, max_log_cost),) = train_df.selectExpr(
        "min(label)", "max(label)"
    ).collect()

    has_cost_expr = (
        f"{null_if_infinite(parse_number('shipping_cost'))} IS NOT NULL AS has_cost"
    )
    loadable_df = loadable_rows(raw_df.selectExpr("*", has_cost_expr))
    output_exprs = ["row_pos", "if(has_cost, shipping_cost, NULL) AS stated_cost"]
    if min_log_cost == max_log_cost:
        constant_cost = "0D" if min_log_cost is None else f"exp({min_log_cost!r}D)"
        return loadable_df.selectExpr(
            *output_exprs, f"{constant_cost} AS estimated_cost"
        )

    model = Pipeline(
        stages=[
            FeatureHasher(
                inputCols=list(_CATEGORICAL_FEATURES),
                outputCol="labels",
                numFeatures=2**8,
            ),
            VectorAssembler(
                inputCols=[*_NUMERIC_FEATURES, "cheapness", "labels"],
                outputCol="features",
            ),
            LinearRegression(
                solver="normal",
                weightCol="weight",
                regParam=1e-4,
                standardization=False,
            ),
        ]
    ).fit(train_df)
    predictions_df = model.transform(
        _build_features(loadable_df, _NUMERIC_FEATURES, *output_exprs)
    )
    return predictions_df.selectExpr(
        "row_pos", "stated_cost", "exp(prediction) AS estimated_cost"
    )


def _build_features(
    lines_df: DataFrame, numeric_features: dict[str, str], *passthrough_exprs: str
) -> DataFrame:
    feature_exprs = (
        f"{expr} AS {name}"
        for name, expr in (numeric_features | _CATEGORICAL_FEATURES).items()
    )
    # A fixed fee matters only for low-value shipments, so this term decays as sales increase.
    return lines_df.selectExpr(*passthrough_exprs, *feature_exprs).selectExpr(
        "*", "exp(-log_sales / 2) AS cheapness"
    )
