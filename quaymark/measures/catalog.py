"""Evaluate business measures by name, for any grouping, filters and date role.

    evaluate_measures(star, ["otif_rate", "sales_yoy_growth"], Selection(("year",), {"market": ["Europe"]}))

Only the requested measures are computed. Evaluating all 54 scans the fact table four times: for
period totals, customers per segment, orders per region, and daily sales, from which the remaining
measure families are derived.
"""

from collections.abc import Callable, Collection, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, when, zeroifnull

from quaymark.functions import alias_columns
from quaymark.functions.aggregates import count_distinct_values
from quaymark.functions.arithmetic import MONEY_TOTAL_TYPE, growth_rate
from quaymark.functions.dates import CALENDAR_ATTRIBUTES
from quaymark.layers.dimensions import GEOGRAPHY, PRODUCT, Dimension
from quaymark.layers.star import DATE_KEYS, Star
from quaymark.measures import benchmarks, periods, totals
from quaymark.measures.periods import OWN, PRIOR, SHIPPED
from quaymark.measures.selection import RETURN_FLAG, Selection
from quaymark.operators.joins import left_join_null_safe
from quaymark.operators.reshape import coalesce_rows_by_key, union_by_name
from quaymark.sources.storage import checkpoint

# Distinct counts on a dimension. Only that dimension's filters apply; the fact table is not read.
MEMBER_COUNTS = {
    GEOGRAPHY: {"total_countries": "order_country", "total_markets": "market"},
    PRODUCT: {"total_departments": "department_id", "active_categories": "category_id"},
}
# Measures whose KPI cards show a year-over-year badge.
KPI_CARD_MEASURES = (
    "avg_discount",
    "avg_revenue_per_unit",
    "avg_shipping_delay_days",
    "late_delivery_rate",
    "on_time_delivery_rate",
    "otif_rate",
    "profit_margin",
    "return_rate",
    "total_profit",
    "total_units_sold",
)
# Prior-year and year-over-year measures, mapped to their base measures.
PRIOR_YEAR_MEASURES = {"sales_py": "total_sales", "orders_py": "total_orders"}
YOY_GROWTH_MEASURES = {
    "sales_yoy_growth": "total_sales",
    "orders_yoy_growth": "total_orders",
    **{f"{measure}_yoy_growth": measure for measure in KPI_CARD_MEASURES},
}
TO_DATE_MEASURES = ("sales_mtd", "sales_ytd")
BY_SHIPPING_DATE = "late_rate_by_shipping_date"
REGION_RANK = "region_sales_rank"
SEGMENT_SHARES = ("segment_share", "top_segment_share")
SEGMENT_MEASURES = ("top_segment", *SEGMENT_SHARES)
# Measures that default to 0 for a group with no matching members, shipments or customers.
ZERO_WHEN_EMPTY = (
    *MEMBER_COUNTS[GEOGRAPHY],
    *MEMBER_COUNTS[PRODUCT],
    BY_SHIPPING_DATE,
    *SEGMENT_SHARES,
)
# Sales waterfall steps, which support grouping and filtering like any other attribute.
WATERFALL_STEP_COLUMN = "waterfall_category"
WATERFALL_STEPS = {"Gross Sales": "total_gross_sales", "Discounts": "discount_impact"}


class MeasureFamily(NamedTuple):
    """Related measures and the function that computes them, keyed by a subset of the group keys."""

    measures: tuple[str, ...]
    compute: Callable[[Star, Selection], DataFrame]
    from_daily_sales: bool = False


def member_counts(star: Star, selection: Selection, dimension: Dimension) -> DataFrame:
    """Compute a dimension's distinct counts, counting null as a value."""
    dim_selection = selection.only([dimension.key, *dimension.attributes])
    counts = (
        count_distinct_values(column).alias(name)
        for name, column in MEMBER_COUNTS[dimension].items()
    )
    return (
        dim_selection.filter(star.table(dimension.table))
        .groupBy(*dim_selection.by)
        .agg(*counts)
    )


def _get_lowest_otif_region_measures(star: Star, selection: Selection) -> DataFrame:
    lowest_otif_df = benchmarks.weakest_region(star, selection)
    return lowest_otif_df.withColumnRenamed("otif_rate", "weakest_region_otif")


MEASURE_FAMILIES = (
    MeasureFamily(
        tuple(MEMBER_COUNTS[GEOGRAPHY]), partial(member_counts, dimension=GEOGRAPHY)
    ),
    MeasureFamily(
        tuple(MEMBER_COUNTS[PRODUCT]), partial(member_counts, dimension=PRODUCT)
    ),
    MeasureFamily(
        ("top_category", "top_category_share"),
        benchmarks.top_category,
        from_daily_sales=True,
    ),
    MeasureFamily(
        ("weakest_region", "weakest_region_otif"), _get_lowest_otif_region_measures
    ),
    MeasureFamily(
        ("avg_sales_velocity", "slowest_sales_velocity", "slowest_category"),
        benchmarks.velocity_cards,
        from_daily_sales=True,
    ),
)
MEASURES = (
    *totals.MEASURES,
    *PRIOR_YEAR_MEASURES,
    *YOY_GROWTH_MEASURES,
    "waterfall_value",
    BY_SHIPPING_DATE,
    *TO_DATE_MEASURES,
    REGION_RANK,
    *SEGMENT_MEASURES,
    *(measure for family in MEASURE_FAMILIES for measure in family.measures),
)


def evaluate_measures(
    star: Star, measures: Sequence[str], selection: Selection = Selection()
) -> DataFrame:
    """Return one row per selected group, with the grouping columns followed by the measures.

    A group is included if it has order lines in the selected period or in one used by a requested
    measure: the prior year, the same days by shipping date, or the month or year to date.
    """
    if unknown := [name for name in measures if name not in MEASURES]:
        raise ValueError(f"unknown measures: {', '.join(unknown)}")
    query = selection.without(WATERFALL_STEP_COLUMN).on_calendar()
    requested = set(measures)
    additive = [
        TO_DATE_MEASURES,
        [REGION_RANK],
        *(f.measures for f in MEASURE_FAMILIES if f.from_daily_sales),
    ]
    should_preaggregate = (
        sum(bool(requested.intersection(names)) for names in additive) > 1
    )
    daily_star = _build_daily_sales_star(star, query) if should_preaggregate else star

    df = _build_period_rows(star, query, requested)
    if to_date_measures := [name for name in TO_DATE_MEASURES if name in requested]:
        df = union_by_name(
            df,
            periods.compute_sales_to_date(daily_star, query).dropna(
                "all", subset=to_date_measures
            ),
        )
    result_df = totals.fill_empty_groups(
        coalesce_rows_by_key(df, query.by), col("has_lines")
    )

    if REGION_RANK in requested:
        result_df = benchmarks.with_region_sales_rank(result_df, daily_star, query)
        result_df = result_df.withColumn(
            "total_sales", col("total_sales").cast(MONEY_TOTAL_TYPE)
        )
    if requested.intersection(SEGMENT_MEASURES):
        result_df = benchmarks.with_segment_measures(result_df, star, query)
    for family in MEASURE_FAMILIES:
        if family_measures := [name for name in family.measures if name in requested]:
            family_df = family.compute(
                daily_star if family.from_daily_sales else star, query
            )
            join_keys = [name for name in query.by if name in family_df.columns]
            result_df = left_join_null_safe(
                result_df, family_df.select(*join_keys, *family_measures), join_keys
            )
    group_columns = {
        name: "full_date" if name == selection.date_role else name
        for name in selection.by
    }
    measure_columns = (_build_measure_column(name).alias(name) for name in measures)
    return _with_waterfall_steps(result_df, selection).select(
        *alias_columns(**group_columns), *measure_columns
    )


def _build_period_rows(
    star: Star, selection: Selection, requested: Collection[str]
) -> DataFrame:
    """Return one row per group and period, with only that period's measure columns populated."""
    prior = [
        base
        for name, base in (PRIOR_YEAR_MEASURES | YOY_GROWTH_MEASURES).items()
        if name in requested
    ]
    current = [
        name
        for name in totals.MEASURES
        if name in (*requested, *prior, *WATERFALL_STEPS.values())
    ]
    sources = {name: (OWN, name) for name in current} | {
        f"prior_{base}": (PRIOR, base) for base in prior
    }
    if BY_SHIPPING_DATE in requested:
        sources[BY_SHIPPING_DATE] = (SHIPPED, "late_delivery_rate")
    required_periods, required_measures = map(dict.fromkeys, zip(*sources.values()))
    df = periods.aggregate_by_period(
        star, selection, required_periods, required_measures
    )
    columns = (
        when(df.period == period, df[measure]).alias(alias)
        for alias, (period, measure) in sources.items()
    )
    return df.select(*selection.by, *columns, (df.period == OWN).alias("has_lines"))


def _build_daily_sales_star(star: Star, selection: Selection) -> Star:
    """Return a star with a checkpointed rollup by day, category, region and selection attributes."""
    attributes = [
        *selection.without(*CALENDAR_ATTRIBUTES).attributes,
        benchmarks.CATEGORY,
    ]
    date_keys = ("order_date_key", DATE_KEYS[selection.date_role])
    group_keys = {*attributes, benchmarks.REGION, RETURN_FLAG, *date_keys}
    sums = (F.sum(name).alias(name) for name in ("net_sales", "order_quantity"))
    return star.with_fact(
        checkpoint(star.lines(*group_keys).groupBy(*sorted(group_keys)).agg(*sums))
    )


def _build_measure_column(measure: str) -> Column:
    """Build a measure's output expression, to be evaluated after all measure families are joined."""
    if measure in PRIOR_YEAR_MEASURES:
        return col(f"prior_{PRIOR_YEAR_MEASURES[measure]}")
    if measure in YOY_GROWTH_MEASURES:
        return growth_rate(
            YOY_GROWTH_MEASURES[measure], f"prior_{YOY_GROWTH_MEASURES[measure]}"
        )
    if measure == "waterfall_value":
        amounts = (
            when(col(WATERFALL_STEP_COLUMN) == step, col(name))
            for step, name in WATERFALL_STEPS.items()
        )
        return coalesce(*amounts)
    if measure in ZERO_WHEN_EMPTY:
        return zeroifnull(measure)
    return col(measure)


def _with_waterfall_steps(groups_df: DataFrame, selection: Selection) -> DataFrame:
    """Add the waterfall step: a row per step if grouped by it, else the only selected step or null."""
    steps = [
        step
        for step in WATERFALL_STEPS
        if step in selection.filters.get(WATERFALL_STEP_COLUMN, WATERFALL_STEPS)
    ]
    if WATERFALL_STEP_COLUMN not in selection.by and len(steps) != 1:
        steps = [None]
    return groups_df.withColumn(
        WATERFALL_STEP_COLUMN, explode(lit(steps).cast("array<string>"))
    )
