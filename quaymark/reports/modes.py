"""Shipping mode reports: scheduled and actual shipping times, reliability and profitability."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, every, isnotnull, lit, when

from quaymark.functions import alias_columns
from quaymark.functions.aggregates import rounded_mean
from quaymark.functions.arithmetic import percentage, ratio
from quaymark.layers.star import Star, is_not_returned_or_cancelled
from quaymark.measures import totals
from quaymark.measures.selection import Selection
from quaymark.operators.joins import left_join_null_safe
from quaymark.operators.reshape import explode_rows, value_counts

STANDARD_CLASS, SECOND_CLASS, FIRST_CLASS, SAME_DAY = MAIN_MODES = (
    "Standard Class",
    "Second Class",
    "First Class",
    "Same Day",
)
SCORECARD_MEASURES = (
    "total_sales",
    "profit_margin",
    "avg_discount",
    "avg_shipping_delay_days",
    "late_delivery_rate",
    "otif_rate",
)
IMPACT_MEASURES = (
    "total_orders",
    "otif_rate",
    "late_delivery_rate",
    "avg_shipping_delay_days",
    "profit_margin",
)


def days_distribution(star: Star, mode: str) -> DataFrame:
    """Count a mode's lines by scheduled and actual days, excluding returns and cancellations."""
    return _count_values_for_mode(
        star, mode, "days_shipping_scheduled", "days_shipping_actual"
    )


def status_share(star: Star, mode: str) -> DataFrame:
    """Return a mode's share of lines per delivery status, excluding returns and cancellations."""
    total_lines = F.sum("row_count").over(Window.partitionBy("shipping_mode"))
    status_counts = _count_values_for_mode(star, mode, "delivery_status")
    return status_counts.withColumn("pct_of_mode", percentage("row_count", total_lines))


def schedule_summary(star: Star) -> DataFrame:
    """Compare scheduled and actual shipping days per mode, excluding returns and cancellations."""
    by_mode = star.kept().lines("shipping_mode", matched=True).groupBy("shipping_mode")
    return by_mode.agg(
        F.min("days_shipping_scheduled").alias("min_scheduled"),
        F.max("days_shipping_scheduled").alias("max_scheduled"),
        rounded_mean("days_shipping_scheduled").alias("avg_scheduled"),
        rounded_mean("days_shipping_actual").alias("avg_actual"),
    )


def scorecard(star: Star, selection: Selection = Selection()) -> DataFrame:
    """Compare shipping modes in each selected group by order share, margin, delay and reliability.

    An order that uses two modes counts towards both, so the shares can sum to more than 1.
    """
    parent_selection = selection.without("shipping_mode")
    mode_totals = selection.across("shipping_mode").totals(
        star, "total_orders", *SCORECARD_MEASURES
    )
    parent_totals = parent_selection.totals(star, all_orders=totals.total_orders())
    share = ratio("total_orders", "all_orders").alias("order_share")
    return left_join_null_safe(mode_totals, parent_totals, parent_selection.by).select(
        *parent_selection.by,
        "shipping_mode",
        "total_orders",
        share,
        *SCORECARD_MEASURES,
    )


def promise_windows(star: Star, extra_days: Sequence[int]) -> DataFrame:
    """Simulate each mode's late and OTIF rates with scheduled days extended by ``extra_days``."""
    delay_thresholds = {
        f"misses_{i}": days for i, days in enumerate(sorted(set(extra_days)))
    }
    late_count_exprs = {
        name: count_if(
            is_not_returned_or_cancelled() & (col("shipping_delay_days") > days)
        )
        for name, days in delay_thresholds.items()
    }
    orders = Selection(("shipping_mode", "order_id")).totals(
        star,
        kept=totals.net_items(),
        in_full=every(is_not_returned_or_cancelled()),
        **late_count_exprs,
    )
    scenarios = (
        {"extra_days": lit(days), "misses": name}
        for name, days in delay_thresholds.items()
    )
    is_otif = col("in_full") & (col("misses") == 0)
    return (
        explode_rows(orders, scenarios, keep=["shipping_mode", "kept", "in_full"])
        .groupBy("shipping_mode", "extra_days")
        .agg(
            F.sum("kept").alias("kept_items"),
            F.sum("misses").alias("late_items"),
            ratio(F.sum("misses"), F.sum("kept")).alias("late_delivery_rate"),
            count("*").alias("total_orders"),
            ratio(count_if(is_otif), count("*")).alias("otif_rate"),
        )
    )


def achievable_promises(star: Star, service_level: float) -> DataFrame:
    """Find the shortest lead time per mode and region that historically met ``service_level``.

    Excludes returns, cancellations and lines with null shipping days. The exact percentile is
    computed from a histogram of shipping days to avoid sorting individual lines.
    """
    if not 0 < service_level <= 1:
        raise ValueError("the service level must be above 0 and at most 1")
    group_cols = ("shipping_mode", "order_region")
    days_col = "days_shipping_actual"
    histogram = (
        star.kept()
        .lines(*group_cols)
        .filter(isnotnull(days_col))
        .groupBy(*group_cols, days_col)
        .agg(*alias_columns(items=count("*"), late=count_if("is_late_delivery")))
        .withColumn(
            "within",
            F.sum("items").over(Window.partitionBy(*group_cols).orderBy(days_col)),
        )
        .withColumn("total", F.sum("items").over(Window.partitionBy(*group_cols)))
    )
    meets_service_level = histogram.within >= histogram.total * Decimal(
        str(service_level)
    )
    return histogram.groupBy(*group_cols).agg(
        F.sum("items").alias("kept_items"),
        (F.sum("late") / F.sum("items")).alias("late_delivery_rate"),
        F.min(when(meets_service_level, col(days_col))).alias("achievable_days"),
        F.min(when(meets_service_level, histogram.within / histogram.total)).alias(
            "share_within_days"
        ),
    )


def change_impact(star: Star, change_date: date, days: int = 90) -> DataFrame:
    """Compare each mode's reliability and margin before versus on or after ``change_date``."""
    phase = when(col("is_after"), "after").otherwise("before")
    lines = (
        star.ordered_around(change_date, days)
        .lines("shipping_mode")
        .withColumn("phase", phase)
    )
    return totals.aggregate_measures(
        lines, ["shipping_mode", "phase"], *IMPACT_MEASURES
    )


def _count_values_for_mode(star: Star, mode: str, *by: str) -> DataFrame:
    lines = (
        star.kept()
        .lines("shipping_mode", matched=True)
        .filter(col("shipping_mode") == mode)
    )
    return value_counts(lines.select("shipping_mode", *by))
