"""Predict which order lines are unprofitable."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from starloom.operators.staging import checkpoint

_NUMERIC_FEATURES = {
    "rebate": "asinh(discount)",
    "is_return": "double(sales < 0)",
    "sales_magnitude": "rint(log10(1 + abs(sales)))",
    "quantity_magnitude": "rint(log2(1 + abs(double(quantity))))",
}
_CATEGORICAL_FEATURES = {
    "kind": "concat(category, '/', sub_category)",
    "buyer": "segment",
    "route": "ship_mode",
}


def predict_loss_probabilities(lines_df: DataFrame, cutoff: date) -> DataFrame:
    """Score sales lines on or after ``cutoff`` with a logistic regression trained on earlier lines.

    All features are discrete, so the training data is pre-aggregated to counts per combination. The
    solver iterates over these weighted rows, so training scans the facts once regardless of their size.
    """
    features = _NUMERIC_FEATURES | _CATEGORICAL_FEATURES
    features_df = lines_df.selectExpr(
        "line_id",
        "order_date",
        "profit < 0 AS is_loss",
        *(f"{expr} AS {name}" for name, expr in features.items()),
    )
    train_filter = f"order_date < DATE '{cutoff}'"
    train_df = checkpoint(
        features_df.filter(train_filter)
        .groupBy(*features, "is_loss")
        .count()
        .selectExpr(*features, "double(is_loss) AS label", "double(count) AS weight")
    )
    holdout_df = features_df.filter(f"NOT {train_filter}")
    ((loss_rate,),) = train_df.selectExpr(
        "coalesce(sum(label * weight) / sum(weight), 0D)"
    ).collect()
    if loss_rate in (0, 1):
        return holdout_df.selectExpr(
            "line_id", "is_loss", f"{loss_rate}D AS loss_probability"
        )
    model = Pipeline(
        stages=[
            FeatureHasher(
                inputCols=list(_CATEGORICAL_FEATURES),
                outputCol="labels",
                numFeatures=2**12,
            ),
            VectorAssembler(
                inputCols=[*_NUMERIC_FEATURES, "labels"], outputCol="features"
            ),
            LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=25, tol=1e-4),
        ]
    ).fit(train_df)
    probability = vector_to_array("probability")[1].alias("loss_probability")
    return model.transform(holdout_df).select("line_id", "is_loss", probability)
