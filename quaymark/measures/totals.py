"""Aggregate measures computed from the order lines in a group.

Each measure is an aggregate expression over fact rows, so it works with any ``groupBy``, ``rollup``
or ``cube``, and subtotals are always computed from lines rather than from finer-grained aggregates.
Returned and cancelled lines are included unless a measure refers to net lines, which exclude them.
Distinct counts treat null as one value. Spark pre-aggregates to one row per order, customer or day
before the shuffle, so even a very large group is distributed across tasks.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, zeroifnull

from quaymark.functions.aggregates import count_distinct_values, exact_mean
from quaymark.functions.arithmetic import ratio
from quaymark.layers.star import is_not_returned_or_cancelled

# An order is not on time and in full (OTIF) if any of its lines is late or unfulfilled.
# Defined as a SQL string so that the published views can reuse it.
FAILS_OTIF = "(is_return_or_cancellation OR shipping_delay_days > 0) IS TRUE"

MEASURES: dict[str, Callable[[], Column]] = {}
# Default counts and ratios for empty groups. Sums and means stay null.
EMPTY_GROUP_DEFAULTS = {
    **dict.fromkeys(
        ("total_order_items", "total_orders", "total_customers", "otif_orders"), 0
    ),
    **dict.fromkeys(
        ("late_order_items", "return_count", "late_delivery_rate", "return_rate"), 0
    ),
    **dict.fromkeys(
        ("profit_margin", "avg_revenue_per_unit", "otif_rate", "velocity"), 0
    ),
    "on_time_delivery_rate": 1,
}


def measure(func: Callable[[], Column]) -> Callable[[], Column]:
    """Register an aggregate in ``MEASURES`` under its function name."""
    MEASURES[func.__name__] = func
    return func


def aggregate_measures(
    lines: DataFrame, by: Sequence[str], *measures: str, **extra_aggs: Column
) -> DataFrame:
    """Group fact lines by the ``by`` columns and compute the named measures and extra aggregates."""
    aggregates = {name: MEASURES[name]() for name in measures} | extra_aggs
    return lines.groupBy(*by).agg(
        *(column.alias(name) for name, column in aggregates.items())
    )


def fill_empty_groups(groups: DataFrame, has_lines: Column) -> DataFrame:
    """Set the counts and ratios of empty groups to their defaults."""
    measure_names = (name for name in EMPTY_GROUP_DEFAULTS if name in groups.columns)
    return groups.withColumns(
        {
            name: when(has_lines, col(name)).otherwise(EMPTY_GROUP_DEFAULTS[name])
            for name in measure_names
        }
    )


def net_items() -> Column:
    """Count the net lines: those that were neither returned nor cancelled."""
    return count_if(is_not_returned_or_cancelled())


def net_units() -> Column:
    """Sum the quantity of net lines, defaulting to 0 if there are no non-null quantities."""
    return zeroifnull(
        F.sum(when(is_not_returned_or_cancelled(), col("order_quantity")))
    )


def active_days() -> Column:
    """Count the distinct order dates of net lines."""
    return count_distinct_values(
        "order_date_key", where="NOT is_return_or_cancellation"
    )


@measure
def total_sales() -> Column:
    """Sum revenue after discounts. Returns have negative amounts and reduce the total."""
    return F.sum("net_sales")


@measure
def total_gross_sales() -> Column:
    """Sum revenue before discounts."""
    return F.sum("gross_sales")


@measure
def discount_impact() -> Column:
    """Return the total discount as a negative amount."""
    return -F.sum("discount_amount")


@measure
def total_profit() -> Column:
    """Sum profit. Despite its name, ``profit_per_order`` is a line-level value."""
    return F.sum("profit_per_order")


@measure
def total_units_sold() -> Column:
    """Sum the units ordered, minus the units returned."""
    return F.sum("order_quantity")


@measure
def total_order_items() -> Column:
    """Count order lines, not orders."""
    return count("*")


@measure
def total_orders() -> Column:
    """Count the distinct orders in the group."""
    return count_distinct_values("order_id")


@measure
def total_customers() -> Column:
    """Count the distinct customers in the group."""
    return count_distinct_values("customer_key")


@measure
def profit_margin() -> Column:
    """Return profit as a fraction of revenue."""
    return ratio(total_profit(), total_sales())


@measure
def avg_revenue_per_unit() -> Column:
    """Return revenue divided by units sold."""
    return ratio(total_sales(), total_units_sold())


@measure
def avg_discount() -> Column:
    """Return the mean discount rate per line, not weighted by line value."""
    return exact_mean(col("discount_rate").cast("decimal(8,4)"))


@measure
def avg_lead_time_days() -> Column:
    """Return the mean actual shipping time in days."""
    return exact_mean("days_shipping_actual")


@measure
def avg_shipping_delay_days() -> Column:
    """Return the mean shipping delay in days relative to schedule. Early lines offset late ones."""
    return exact_mean("shipping_delay_days")


@measure
def late_order_items() -> Column:
    """Count the net lines that shipped late."""
    return count_if(is_not_returned_or_cancelled() & col("is_late_delivery"))


@measure
def late_delivery_rate() -> Column:
    """Return the fraction of net lines that shipped late."""
    return ratio(late_order_items(), net_items())


@measure
def on_time_delivery_rate() -> Column:
    """Return 1 minus the late delivery rate."""
    return 1 - late_delivery_rate()


@measure
def return_count() -> Column:
    """Count the lines that were returned or cancelled."""
    return count_if("is_return_or_cancellation")


@measure
def return_rate() -> Column:
    """Return the fraction of all lines that were returned or cancelled."""
    return ratio(return_count(), total_order_items())


@measure
def otif_orders() -> Column:
    """Count the orders with no late, returned or cancelled lines in the group."""
    return total_orders() - count_distinct_values("order_id", where=FAILS_OTIF)


@measure
def otif_rate() -> Column:
    """Return the fraction of orders that were on time and in full."""
    return ratio(otif_orders(), total_orders())


@measure
def velocity() -> Column:
    """Return net units per active day, a proxy for inventory turnover as stock is not recorded."""
    return ratio(net_units(), active_days())
