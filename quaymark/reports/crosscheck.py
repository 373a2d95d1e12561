"""Reconcile dashboard measures with the KPI views.

The views exclude returns and lines without a matching dimension row; the measures include them.
This report shows whether that causes a visible discrepancy in each month.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, equal_null, lit, when

from quaymark.functions import alias_columns
from quaymark.functions.aggregates import rounded_mean
from quaymark.functions.arithmetic import MONEY_TOTAL_TYPE, percentage
from quaymark.layers.dimensions import CUSTOMER, GEOGRAPHY, SHIPPING_MODE
from quaymark.layers.star import Star, is_not_returned_or_cancelled
from quaymark.measures import totals
from quaymark.operators.joins import lookup_join
from quaymark.operators.reshape import explode_rows
from quaymark.reports.views import OTIF

METRICS = ("late_delivery_rate", "profit_margin", "otif_rate", "avg_lead_time")
MONTH_COLUMNS = ["year", "month_num"]


def reconcile_measures_with_views(star: Star) -> DataFrame:
    """Return ``measure_value``, ``view_value`` and whether they match, per month and metric."""
    monthly_values = (
        _compute_measure_values(star)
        .alias("measures")
        .join(_compute_view_values(star).alias("views"), MONTH_COLUMNS)
    )
    metric_rows = (
        {
            "metric": lit(name),
            "measure_value": f"measures.{name}",
            "view_value": f"views.{name}",
        }
        for name in METRICS
    )
    comparison = explode_rows(monthly_values, metric_rows, keep=MONTH_COLUMNS)
    return comparison.withColumn("agrees", equal_null("measure_value", "view_value"))


def _compute_measure_values(star: Star) -> DataFrame:
    def percentage_or_zero(numerator: Column, denominator: Column) -> Column:
        return when(
            denominator != 0, percentage(numerator, denominator, MONEY_TOTAL_TYPE)
        ).otherwise(0)

    return totals.aggregate_measures(
        star.lines(*MONTH_COLUMNS),
        MONTH_COLUMNS,
        late_delivery_rate=percentage_or_zero(
            totals.late_order_items(), totals.net_items()
        ),
        profit_margin=percentage_or_zero(totals.total_profit(), totals.total_sales()),
        otif_rate=percentage_or_zero(totals.otif_orders(), totals.total_orders()),
        avg_lead_time=rounded_mean("days_shipping_actual"),
    )


def _compute_view_values(star: Star) -> DataFrame:
    """Compute monthly metrics over each view's lines, reusing the already monthly OTIF view."""
    lines = star.lines(*MONTH_COLUMNS)
    for dimension in (GEOGRAPHY, SHIPPING_MODE, CUSTOMER):
        match_flag = lit(True).alias(f"has_{dimension.entity}")
        dimension_keys = star.table(dimension.table).select(dimension.key, match_flag)
        lines = lookup_join(
            lines, dimension_keys, [dimension.key], spread_by="order_item_id"
        )
    in_mode_views = (
        is_not_returned_or_cancelled() & lines.has_geography & lines.has_shipping_mode
    )
    in_regional_view = (
        is_not_returned_or_cancelled() & lines.has_geography & lines.has_customer
    )

    late_count = count_if(in_mode_views & lines.is_late_delivery)
    item_count = count_if(in_mode_views)
    profit = F.sum(when(in_mode_views, lines.profit_per_order))
    sales = F.sum(when(in_mode_views, lines.net_sales))
    agg_exprs = alias_columns(
        late_delivery_rate=percentage(late_count, item_count),
        profit_margin=percentage(profit, sales, MONEY_TOTAL_TYPE),
        avg_lead_time=rounded_mean(when(in_regional_view, lines.days_shipping_actual)),
    )
    otif = OTIF.over(star).withColumnRenamed("otif_rate_pct", "otif_rate")
    return lines.groupBy(*MONTH_COLUMNS).agg(*agg_exprs).join(otif, MONTH_COLUMNS)
