"""Before/after analysis of a change, comparing each group with the other groups as a baseline.

The window functions here run on aggregated data, with one row per region or category.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    count_distinct,
    count_if,
    get,
    shiftright,
    size,
    sort_array,
    try_divide,
    when,
    zeroifnull,
)

from quaymark.functions import let, alias_columns
from quaymark.layers.star import Star
from quaymark.measures import totals
from quaymark.operators.reshape import coalesce_rows_by_key

PHASES = {"before": False, "after": True}


def region_intervention(star: Star, change_day: date, days: int = 90) -> DataFrame:
    """Compare each region's before/after late rate and lead time with those of all other regions.

    As in the regional view, this excludes returned or cancelled lines and lines without a matching
    geography or customer.
    """
    period_star = star.kept().ordered_around(change_day, days)
    regions = _aggregate_by_phase(
        period_star.lines("order_region", "customer_segment", matched=True),
        "order_region",
        orders=count_distinct("order_id"),
        late_rate_sum=count_if("is_late_delivery"),
        late_rate_count=F.count("*"),
        lead_time_sum=F.sum("days_shipping_actual"),
        lead_time_count=F.count("days_shipping_actual"),
    )

    def sum_other_regions(name: str) -> Column:
        return F.sum(name).over(Window.partitionBy()) - zeroifnull(name)

    measures = {f"orders_{phase}": zeroifnull(f"orders_{phase}") for phase in PHASES}
    for measure in ("late_rate", "lead_time"):
        sum_count_cols = [
            (f"{measure}_sum_{phase}", f"{measure}_count_{phase}") for phase in PHASES
        ]
        before, after = (try_divide(total, count) for total, count in sum_count_cols)
        baseline = [
            try_divide(sum_other_regions(total), sum_other_regions(count))
            for total, count in sum_count_cols
        ]
        measures |= {
            f"{measure}_before": before,
            f"{measure}_after": after,
            f"{measure}_change": after - before,
            f"others_{measure}_change": baseline[1] - baseline[0],
        }
    return regions.select("order_region", *alias_columns(**measures))


def discount_policy(star: Star, change_day: date, days: int = 90) -> DataFrame:
    """Compare each category's before/after discount and margin with the other categories' median.

    ``moved_closer`` is true when both gaps to the median narrowed. Returns are included.
    """
    categories = _aggregate_by_phase(
        star.ordered_around(change_day, days).lines("category_name"),
        "category_name",
        avg_discount=totals.avg_discount(),
        profit_margin=totals.profit_margin(),
    )
    gaps = {"discount_gap": "avg_discount", "margin_gap": "profit_margin"}
    for gap, measure in gaps.items():
        for phase in PHASES:
            value = col(f"{measure}_{phase}")
            gap_col = f"{gap}_{phase}"
            sorted_values = sort_array(collect_list(value).over(Window.partitionBy()))
            categories = categories.withColumn(gap_col, sorted_values)
            categories = categories.withColumn(
                gap_col, value - _leave_one_out_median(col(gap_col), value)
            )
    discount_gap_narrowed, margin_gap_narrowed = (
        F.abs(f"{gap}_after") < F.abs(f"{gap}_before") for gap in gaps
    )
    both_non_null = discount_gap_narrowed.isNotNull() & margin_gap_narrowed.isNotNull()
    return categories.withColumn(
        "moved_closer", when(both_non_null, discount_gap_narrowed & margin_gap_narrowed)
    )


def _aggregate_by_phase(
    lines: DataFrame, group_col: str, **aggregates: Column
) -> DataFrame:
    """Return one row per group, pivoting each aggregate to ``<name>_before`` and ``<name>_after``."""
    phase_totals = totals.aggregate_measures(
        lines, [group_col, "is_after"], **aggregates
    )
    pivot_cols = {
        f"{name}_{phase}": when(col("is_after") == is_after, col(name))
        for name in aggregates
        for phase, is_after in PHASES.items()
    }
    return coalesce_rows_by_key(
        phase_totals.select(group_col, *alias_columns(**pivot_cols)), [group_col]
    )


def _leave_one_out_median(sorted_values: Column, excluded: Column) -> Column:
    """Return the median of a sorted array after removing one occurrence of ``excluded``."""

    def median(values: Column) -> Column:
        lower, upper = (
            get(values, shiftright(size(values) - offset, 1)) for offset in (1, 0)
        )
        return (lower + upper) / 2

    return let(
        F.filter(
            sorted_values, lambda _, i: i + 1 != array_position(sorted_values, excluded)
        ),
        median,
    )
