"""Cluster customers by buying behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Log-transform so that the counter-sales account, an outlier in order volume, does not form its own cluster.
_RFM_FEATURES = (
    "log1p(recency_days)",
    "log1p(order_count)",
    "log1p(greatest(total_sales, 0))",
)


def assign_behaviour_clusters(
    activity_df: DataFrame, n_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Add a ``cluster_no`` column using k-means on standardized recency, order count and sales."""
    (feature_stats,) = activity_df.selectExpr(
        [f"array(avg({c}), stddev_pop({c}))" for c in _RFM_FEATURES]
    ).collect()
    if not any(stddev for _, stddev in feature_stats):
        return activity_df.selectExpr("*", "0 AS cluster_no")
    standardized = [
        f"({feature} - {mean!r}D) / {stddev!r}D" if stddev > 1e-12 else "0D"
        for feature, (mean, stddev) in zip(_RFM_FEATURES, feature_stats)
    ]
    features_df = activity_df.withColumn(
        "features", array_to_vector(F.array(*map(F.expr, standardized)))
    )
    model = KMeans(
        k=n_clusters, seed=seed, maxIter=30, tol=0.01, predictionCol="cluster_no"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
