"""Statistical models built on the stored star schema."""

from pyspark.sql import DataFrame, SparkSession

from quaymark.layers.star import Star
from quaymark.models import clusters, effects
from quaymark.plans import marts
from quaymark.sources.warehouse import Warehouse


def late_rate_driver_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of shipping mode, region and segment on late delivery.

    Each effect controls for the others, so a region is not confounded with its shipping mode mix.
    """
    return effects.estimate_lateness_effects(Star.from_folder(spark, data_dir))


def product_value_volume_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products into high-value and high-volume groups.

    High-value products depend on order value, while high-volume products depend on unit margin.
    """
    return clusters.cluster_products_by_value_volume(Star.from_folder(spark, data_dir))


def late_delivery_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each 2018 order line ships late, training on earlier years.

    It uses only features known at order time and replaces the source's unreliable risk label.
    """
    warehouse = Warehouse.fresh(spark, "lateness")
    star = Star.from_folder(spark, data_dir)
    return marts.forecast_lateness(warehouse, star, 2018).drop("baseline")
