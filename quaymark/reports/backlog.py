"""Daily backlog of lines that have been ordered but not yet shipped.

To avoid exploding each line into one row per open day, a line contributes a positive delta when
ordered and a negative delta when shipped. The backlog is the running sum of these deltas.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_diff,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)

from quaymark.functions.arithmetic import MONEY_TOTAL_TYPE
from quaymark.layers.star import Star
from quaymark.measures import totals
from quaymark.operators.reshape import explode_rows

DAILY_MEASURES = ("ordered_items", "shipped_items")
RUNNING_MEASURES = ("open_items", "open_orders", "open_sales", "overdue_items")


def daily_backlog(star: Star, by: str = "shipping_mode") -> DataFrame:
    """Count ordered, shipped, open and overdue lines per group and calendar day.

    A line is open from its order date until the day before it ships, and overdue once its scheduled
    days have elapsed. Excludes returns, cancellations and lines shipped before their order date.
    """
    first_day = lit(star.calendar.first_day)
    last_day = lit(star.calendar.last_day)
    sum_exprs = (
        F.sum(name).alias(name) for name in (*DAILY_MEASURES, *RUNNING_MEASURES)
    )
    daily_deltas = (
        _compute_backlog_deltas(star, by, first_day).groupBy(by, "day").agg(*sum_exprs)
    )
    running_window = Window.partitionBy(by).orderBy("day")
    valid_until = coalesce(lead("day").over(running_window) - 1, last_day)
    running_totals = daily_deltas.withColumns(
        {
            "until": valid_until,
            **{name: F.sum(name).over(running_window) for name in RUNNING_MEASURES},
        }
    )
    is_change_date = col("full_date") == col("day")
    return (
        running_totals.withColumn("full_date", explode(sequence("day", "until")))
        .withColumns(
            {
                name: when(is_change_date, col(name)).otherwise(0)
                for name in DAILY_MEASURES
            }
        )
        .withColumn("open_sales", col("open_sales").cast(MONEY_TOTAL_TYPE))
        .select(by, "full_date", *DAILY_MEASURES, *RUNNING_MEASURES)
    )


def _compute_backlog_deltas(star: Star, by: str, first_day: Column) -> DataFrame:
    """Return backlog deltas, including zero deltas that initialise each group on ``first_day``."""
    order_date = col("order_date")
    shipping_date = col("shipping_date")
    days_to_ship = date_diff(shipping_date, order_date)
    on_time_days = greatest(least("days_shipping_scheduled", days_to_ship), lit(0))
    lines = (
        star.kept().lines(by, "order_date", "shipping_date").filter(days_to_ship >= 0)
    )
    group_cols = [by, "order_id", "order_date", "shipping_date", "due"]
    intervals = totals.aggregate_measures(
        lines.withColumn("due", order_date + on_time_days),
        group_cols,
        "total_order_items",
        "total_sales",
    )

    # Trim overlap with the order's earlier intervals so that each order is counted once per day.
    order_window = Window.partitionBy(by, "order_id").orderBy(
        "order_date", "shipping_date", "due"
    )
    prior_max_end = F.max(shipping_date).over(
        order_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals = intervals.withColumn(
        "uncovered", least(greatest(order_date, prior_max_end), shipping_date)
    )

    items = col("total_order_items")
    sales = zeroifnull("total_sales")
    closing_delta = {
        "open_items": -items,
        "open_sales": -sales,
        "overdue_items": -items,
    }
    deltas = (
        {"day": first_day},
        {
            "day": order_date,
            "ordered_items": items,
            "open_items": items,
            "open_sales": sales,
        },
        {"day": "uncovered", "open_orders": lit(1)},
        {"day": "due", "overdue_items": items},
        {
            "day": shipping_date,
            "shipped_items": items,
            "open_orders": lit(-1),
            **closing_delta,
        },
    )
    zero_delta = dict.fromkeys((*DAILY_MEASURES, *RUNNING_MEASURES), lit(0))
    return explode_rows(intervals, (zero_delta | delta for delta in deltas), keep=[by])
