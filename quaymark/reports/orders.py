"""Dashboard drill-through reports at order and daily grain."""

from calendar import monthrange
from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from quaymark.layers.star import Star
from quaymark.measures.selection import Selection
from quaymark.measures.totals import aggregate_measures
from quaymark.reports.views import EXPORTED_ATTRIBUTES

ORDER_DETAIL_MEASURES = (
    "total_order_items",
    "total_sales",
    "total_profit",
    "return_count",
    "late_order_items",
)


def drill_through(star: Star, filters: Mapping[str, Collection]) -> DataFrame:
    """Aggregate the exported lines that match the dashboard filters to one row per order."""
    lines = Selection(EXPORTED_ATTRIBUTES, filters).lines(star, matched=True)
    date_bounds = {
        "order_date": F.min("order_date"),
        "shipping_date": F.max("shipping_date"),
    }
    orders = aggregate_measures(
        lines, ["order_id"], *ORDER_DETAIL_MEASURES, **date_bounds
    )
    return orders.select("order_id", *date_bounds, *ORDER_DETAIL_MEASURES)


def fulfilment_outcomes(star: Star) -> DataFrame:
    """Classify each order as on time and in full, late, incomplete, or both late and incomplete."""
    measures = ("total_order_items", "return_count", "total_sales")
    max_delay = F.max("shipping_delay_days")
    orders = aggregate_measures(
        star.fact, ["order_id"], *measures, max_delay_days=max_delay
    )
    is_late = orders.max_delay_days > 0
    is_incomplete = orders.return_count > 0
    outcome = (
        when(is_late & is_incomplete, "late_and_incomplete")
        .when(is_late, "late")
        .when(is_incomplete, "incomplete")
        .otherwise("otif")
    )
    return orders.withColumn("outcome", outcome)


def daily_totals_by_destination(star: Star, year: int, month: int) -> DataFrame:
    """Aggregate one month by order date and destination, excluding returns and cancellations."""
    month_start = date(year, month, 1)
    month_end = date(year, month, monthrange(year, month)[1])
    lines = star.ordered_between(month_start, month_end).kept().fact
    group_cols = ["order_date_key", "geography_key"]
    return aggregate_measures(
        lines, group_cols, "total_order_items", "late_order_items", "total_sales"
    )
