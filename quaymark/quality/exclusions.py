"""Break down the fact rows and revenue excluded from each published view by reason."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from quaymark.functions import alias_columns
from quaymark.functions.arithmetic import MONEY_TOTAL_TYPE
from quaymark.functions.dates import CALENDAR_ATTRIBUTES
from quaymark.layers.dimensions import (
    CUSTOMER,
    DIMENSIONS,
    GEOGRAPHY,
    PRODUCT,
    SHIPPING_MODE,
)
from quaymark.layers.star import DATE_KEYS, Star
from quaymark.measures import totals
from quaymark.operators.reshape import explode_rows
from quaymark.reports.views import VIEWS, View

# The attributes each dimension join provides. Order matters: the first unmatched join is reported.
ATTRIBUTES_BY_JOIN = {
    "order_date": ["order_date", *CALENDAR_ATTRIBUTES],
    "shipping_date": ["shipping_date"],
    **{
        dim.entity: dim.attributes
        for dim in (CUSTOMER, PRODUCT, GEOGRAPHY, SHIPPING_MODE)
    },
}


def summarise_view_exclusions(star: Star) -> DataFrame:
    """Return the fact table's line count, sales and share of all lines per view and ``outcome``.

    The outcome is ``included`` or the first reason the view excludes a line. Reasons are derived
    from the view definitions, and a single scan aggregates lines by their return and match flags.
    """
    lines = star.fact.withColumns(
        {f"has_{role}": star.calendar.covers(key) for role, key in DATE_KEYS.items()}
    )
    for dimension in DIMENSIONS:
        match_flag = lit(True).alias(f"has_{dimension.entity}")
        lines = star.join(lines, dimension, [match_flag], spread_by="order_item_id")
    flag_columns = [
        "is_return_or_cancellation",
        *(f"has_{name}" for name in ATTRIBUTES_BY_JOIN),
    ]
    measures = ["total_order_items", "total_sales"]
    outcomes = (
        {"view_name": lit(view.name), "outcome": _exclusion_outcome(view)}
        for view in VIEWS
    )
    items = F.sum("total_order_items")
    sales = F.sum("total_sales").cast(MONEY_TOTAL_TYPE)
    return (
        explode_rows(
            totals.aggregate_measures(lines, flag_columns, *measures),
            outcomes,
            keep=measures,
        )
        .groupBy("view_name", "outcome")
        .agg(*alias_columns(total_order_items=items, total_sales=sales))
        .withColumn(
            "item_share", col(measures[0]) / items.over(Window.partitionBy("view_name"))
        )
    )


def _exclusion_outcome(view: View) -> Column:
    reasons = (
        []
        if view.with_returns
        else [when(col("is_return_or_cancellation"), "returned")]
    )
    for name, attributes in ATTRIBUTES_BY_JOIN.items():
        if set(attributes) & set(view.attributes):
            reasons.append(when(~col(f"has_{name}").eqNullSafe(True), f"no_{name}"))
    return coalesce(*reasons, lit("included"))
