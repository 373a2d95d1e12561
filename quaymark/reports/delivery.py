"""Delivery performance reports: late delivery and on-time-in-full (OTIF) rates."""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    make_date,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from quaymark.functions import alias_columns
from quaymark.functions.arithmetic import percentage, ratio
from quaymark.functions.dates import month_of, year_of
from quaymark.layers.star import DATE_KEYS, Star
from quaymark.measures.totals import FAILS_OTIF
from quaymark.operators.reshape import union_by_name
from quaymark.operators.subtotals import compute_entity_subtotals
from quaymark.reports.modes import MAIN_MODES

# Industry benchmark for the share of orders delivered on time and in full.
OTIF_TARGET = 0.85
# Variance below this threshold is floating-point noise from orders with identical outcomes.
VARIANCE_EPSILON = 1e-14


def late_rate_by_region(star: Star, modes: Sequence[str]) -> DataFrame:
    """Return the given modes' late rates by region, to separate mode issues from regional ones."""
    item_count = count("*")
    late_count = count_if("is_late_delivery")
    return (
        star.kept()
        .lines("order_region", "shipping_mode", matched=True)
        .filter(col("shipping_mode").isin(*modes))
        .groupBy("order_region", "shipping_mode")
        .agg(
            item_count.alias("total_order_items"),
            late_count.alias("total_late_orders"),
            percentage(late_count, item_count).alias("late_delivery_rate_pct"),
        )
    )


def late_rate_matrix(star: Star) -> DataFrame:
    """Pivot late rates by region and main shipping mode. Totals are weighted by line count."""

    def late_rate(condition: Column) -> Column:
        late_count, item_count = (
            F.sum(when(condition, col(name))) for name in ("late", "items")
        )
        return ratio(late_count, item_count)

    rates = {
        mode.lower().replace(" ", "_"): late_rate(col("shipping_mode") == mode)
        for mode in MAIN_MODES
    }
    rates["all_modes"] = late_rate(lit(True))
    counts = _count_late_items(star, "order_region", "shipping_mode")
    regions = counts.groupBy("order_region").agg(
        *alias_columns(is_total=lit(False), **rates)
    )
    grand_total = counts.agg(*alias_columns(is_total=lit(True), **rates))
    return union_by_name(regions, grand_total).select(
        "is_total", "order_region", *rates
    )


def late_rate_by_date_role(star: Star) -> DataFrame:
    """Return monthly late rates by both order date and shipping date."""
    count_exprs, output_cols = [], []
    for role, prefix in (("order_date", "ordered"), ("shipping_date", "shipped")):
        matches_role = col("role") == DATE_KEYS[role]
        items_col = f"{prefix}_items"
        late_col = f"{prefix}_late_items"
        count_exprs.append(count_if(matches_role).alias(items_col))
        count_exprs.append(
            count_if(matches_role & col("is_late_delivery")).alias(late_col)
        )
        output_cols += [
            zeroifnull(items_col).alias(items_col),
            zeroifnull(late_col).alias(late_col),
        ]
        output_cols.append(ratio(late_col, items_col).alias(f"late_rate_by_{role}"))
    monthly_counts = (
        star.kept()
        .fact.unpivot("is_late_delivery", list(DATE_KEYS.values()), "role", "day")
        .filter(star.calendar.covers("day"))
        .groupBy(*alias_columns(year=year_of("day"), month_num=month_of("day")))
        .agg(*count_exprs)
    )
    months = star.calendar.months(monthly_counts.sparkSession)
    return months.join(monthly_counts, months.columns, "left").select(
        *months.columns, *output_cols
    )


def otif_trend(star: Star, target: float = OTIF_TARGET) -> DataFrame:
    """Compare yearly, quarterly and monthly OTIF rates with a target."""
    levels = ("year", "quarter", "month_num")
    periods = compute_entity_subtotals(
        star.lines(*levels),
        "order_id",
        by=levels,
        groupings=[levels[:1], levels[:2], levels],
        sums={"failed_items": expr(FAILS_OTIF).cast("int")},
        counts={"total_orders": lit(True), "otif_orders": col("failed_items") == 0},
    )
    period_type = when(periods.by_month_num, "month").when(
        periods.by_quarter, "quarter"
    )
    first_month = coalesce(periods.month_num, periods.quarter * 3 - 2, lit(1))
    rate = ratio("otif_orders", "total_orders")
    return periods.select(
        period_type.otherwise("year").alias("period_type"),
        make_date("year", first_month, lit(1)).alias("period_start"),
        "total_orders",
        "otif_orders",
        rate.alias("otif_rate"),
        lit(float(target)).alias("target_rate"),
        (rate - target).alias("gap_to_target"),
        (rate >= target).alias("meets_target"),
    )


def late_rate_change(star: Star, attribute: str = "shipping_mode") -> DataFrame:
    """Decompose the year-over-year late rate change into rate and mix effects per attribute value.

    ``rate_effect`` comes from the change in a group's late rate, and ``mix_effect`` from the change
    in its share of lines, excluding returns and cancellations. Each holds the other factor at its
    two-year mean, so the effects sum exactly to the year's change. A group with no lines in one
    year uses its rate from the other. A year is omitted if it or the prior year has no lines.
    """
    yoy_counts = (
        _count_late_items(star, "year", attribute)
        .withColumn("is_prior", explode(lit([False, True])))
        .groupBy((col("year") + col("is_prior").cast("int")).alias("year"), attribute)
        .pivot("is_prior", [False, True])
        .agg(*alias_columns(items=F.sum("items"), late=F.sum("late")))
        .toDF("year", attribute, "items", "late", "prior_items", "prior_late")
    )
    year_window = Window.partitionBy("year")
    share, prior_share = (
        zeroifnull(items_col) / F.sum(items_col).over(year_window)
        for items_col in ("items", "prior_items")
    )
    rate = col("late") / col("items")
    prior_rate = col("prior_late") / col("prior_items")
    yoy_rates = yoy_counts.select(
        "year",
        attribute,
        *alias_columns(line_share=share, prior_line_share=prior_share),
        *alias_columns(late_rate=rate, prior_late_rate=prior_rate),
    ).dropna(subset=["line_share", "prior_line_share"])

    filled_rate = coalesce(yoy_rates.late_rate, yoy_rates.prior_late_rate)
    filled_prior_rate = coalesce(yoy_rates.prior_late_rate, yoy_rates.late_rate)
    return yoy_rates.withColumns(
        {
            "rate_effect": (filled_rate - filled_prior_rate)
            * (yoy_rates.line_share + yoy_rates.prior_line_share)
            / 2,
            "mix_effect": (yoy_rates.line_share - yoy_rates.prior_line_share)
            * (filled_rate + filled_prior_rate)
            / 2,
        }
    )


def late_rate_spread(star: Star, attribute: str = "customer_segment") -> DataFrame:
    """Test whether late rates differ across an attribute's values in each quarter.

    Lines within an order are correlated, so each order is one observation: its share of late lines,
    excluding returns and cancellations. ``spread`` is the highest rate minus the lowest.
    ``chi_square`` is the between-group sum of squares divided by the order-level variance, and
    ``differs`` flags significance at the 5% level. Orders with a null value are counted separately.
    """
    lines = star.kept().lines("year", "quarter", attribute)
    fallback_key = when(isnull("order_id"), col("order_item_id"))
    orders = lines.groupBy("year", "quarter", attribute, "order_id", fallback_key).agg(
        avg(col("is_late_delivery").cast("int")).alias("share")
    )
    share = col("share")
    groups = orders.groupBy("year", "quarter", attribute).agg(
        *alias_columns(
            orders=count("*"), late=F.sum(share), squares=F.sum(share * share)
        )
    )

    def exclude_unknown(column: Column) -> Column:
        return when(isnotnull(attribute), column)

    rate = groups.late / groups.orders
    order_count = F.sum(exclude_unknown(groups.orders))
    late_sum = exclude_unknown(groups.late)
    overall_rate = F.sum(late_sum) / order_count
    between_group_ss = greatest(
        F.sum(late_sum * rate) - F.sum(late_sum) * overall_rate, lit(0.0)
    )
    variance = (
        F.sum(exclude_unknown(groups.squares)) / order_count
        - overall_rate * overall_rate
    )
    quarters = groups.groupBy("year", "quarter").agg(
        *alias_columns(
            compared_groups=count(attribute),
            late_delivery_rate=overall_rate,
            lowest_rate=F.min(exclude_unknown(rate)),
            highest_rate=F.max(exclude_unknown(rate)),
            spread=F.max(exclude_unknown(rate)) - F.min(exclude_unknown(rate)),
            chi_square=when(variance > VARIANCE_EPSILON, between_group_ss / variance),
            unknown_orders=F.sum(groups.orders) - zeroifnull(order_count),
            unknown_rate=F.max(when(isnull(attribute), rate)),
        )
    )
    is_significant = quarters.chi_square > _chi_square_critical_value(
        quarters.compared_groups - 1
    )
    return quarters.withColumn("differs", is_significant.eqNullSafe(True))


def _chi_square_critical_value(degrees_of_freedom: Column) -> Column:
    """Approximate the upper 5% chi-square critical value with the Wilson-Hilferty formula."""
    variance = try_divide(lit(2 / 9), degrees_of_freedom)
    return (
        degrees_of_freedom
        * (1 - variance + NormalDist().inv_cdf(0.95) * sqrt(variance)) ** 3
    )


def _count_late_items(star: Star, *by: str) -> DataFrame:
    """Count total (``items``) and ``late`` lines per group, excluding returns and cancellations."""
    grouped = star.kept().lines(*by).groupBy(*by)
    return grouped.agg(
        *alias_columns(items=count("*"), late=count_if("is_late_delivery"))
    )
