"""Segment customers by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, col, greatest, lit, log1p

from martwright.runtime.session import run_concurrently

RFM_FEATURES = ("recency_days", "order_count", "revenue")


def segment_customers(
    activity: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Add a k-means `segment` column, numbered in ascending order of centroid revenue.

    Features are log-transformed and standardised so that the largest accounts do not dominate.
    K-means can converge to a poor local optimum, so the lowest-cost model of `num_runs` is used.
    """
    log_features = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in RFM_FEATURES
    ]
    rfm_df = activity.withColumn("logs", array_to_vector(array(*log_features)))
    if rfm_df.isEmpty():
        return activity.withColumn("segment", lit(0))
    rfm_df = (
        StandardScaler(inputCol="logs", outputCol="features", withMean=True)
        .fit(rfm_df)
        .transform(rfm_df)
    )

    fit_tasks = [
        partial(KMeans(k=num_segments, seed=seed, maxIter=40, tol=0.01).fit, rfm_df)
        for seed in range(num_runs)
    ]
    model = min(
        run_concurrently(activity.sparkSession, fit_tasks),
        key=lambda fitted: fitted.summary.trainingCost,
    )
    centroid_revenues = [
        centroid[RFM_FEATURES.index("revenue")] for centroid in model.clusterCenters()
    ]
    clusters_by_revenue = sorted(
        range(len(centroid_revenues)), key=centroid_revenues.__getitem__
    )
    segment = (array_position(lit(clusters_by_revenue), col("prediction")) - 1).cast(
        "int"
    )
    return model.transform(rfm_df).select(*activity.columns, segment.alias("segment"))
