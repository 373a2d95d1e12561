"""Cluster products into high-value and high-volume segments.

High-value products earn revenue from a few expensive orders, so the priority is protecting order
value. High-volume products earn it from many cheap orders, so the priority is unit margin.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    isnotnull,
    lit,
    ln,
    stddev_pop,
    struct,
    when,
)

from quaymark.layers.star import Star
from quaymark.measures import totals
from quaymark.sources.storage import checkpoint

FEATURE_COLUMNS = ("revenue_per_unit", "velocity")
MAX_ITERATIONS = 10_000
# Converged centroids still vary in their last digits, as summation order is non-deterministic.
TOLERANCE = 1e-9


def build_product_features(star: Star) -> DataFrame:
    """Compute revenue per unit and velocity for each product with positive sales and units.

    Returned and cancelled lines are excluded.
    """
    products = totals.aggregate_measures(
        star.kept().fact.filter(isnotnull("product_key")),
        ["product_key"],
        "total_sales",
        "total_units_sold",
        "velocity",
        revenue_per_unit=totals.avg_revenue_per_unit(),
    )
    has_sales = (products.total_sales > 0) & (products.total_units_sold > 0)
    return products.filter(has_sales).select("product_key", *FEATURE_COLUMNS)


def cluster_products_by_value_volume(star: Star) -> DataFrame:
    """Run k-means (k=2) on the standardised log features. Cluster 1 is the high-value segment."""
    products = checkpoint(build_product_features(star))
    log_stats = products.agg(*map(_compute_log_stats, FEATURE_COLUMNS)).first()
    if not any(log_stats):
        return products.withColumn("cluster_id", lit(1))

    z_scores = (
        (ln(feature) - stats.mean) / stats.deviation if stats else lit(0.0)
        for feature, stats in zip(FEATURE_COLUMNS, log_stats)
    )
    features_df = products.withColumn("features", array_to_vector(array(*z_scores)))
    model = KMeans(k=2, seed=0, tol=TOLERANCE, initSteps=4, maxIter=MAX_ITERATIONS).fit(
        features_df
    )
    centroid_0, centroid_1 = model.clusterCenters()
    high_value_label = int(centroid_1[0] > centroid_0[0])
    cluster_id = when(col("prediction") == high_value_label, 1).otherwise(2)
    return model.transform(features_df).select(
        *products.columns, cluster_id.alias("cluster_id")
    )


def _compute_log_stats(axis: str) -> Column:
    """Aggregate the mean and standard deviation of a feature's log, or null if it is constant."""
    mean = avg(ln(axis))
    stddev = stddev_pop(ln(axis))
    stats = struct(mean.alias("mean"), stddev.alias("deviation"))
    return when(F.min(axis) < F.max(axis), stats)
