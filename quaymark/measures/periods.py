"""Time intelligence measures: prior year, by shipping date, and period to date."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from quaymark.functions.arithmetic import MONEY_TOTAL_TYPE, ratio
from quaymark.functions.dates import CALENDAR_ATTRIBUTES, month_key, year_of
from quaymark.layers.star import DATE_KEYS, Star
from quaymark.measures import totals
from quaymark.measures.selection import LATE_FLAG, RETURN_FLAG, Selection
from quaymark.operators.reshape import coalesce_rows_by_key, explode_rows, union_by_name

DATE_KEY_YEAR_OFFSET = 10_000
LEAP_DAY_MMDD = 229
# How an order line matches the selected dates: directly, from the prior year, or by shipping date.
OWN, PRIOR, SHIPPED = "own", "prior", "shipped"


def aggregate_by_period(
    star: Star,
    selection: Selection,
    periods: Collection[str],
    measures: Collection[str],
) -> DataFrame:
    """Aggregate ``totals`` measures for each non-empty group and ``period`` in a single scan.

    Measures defined on the return or late flag override any grouping or filter on that flag.
    Grouping or filtering by a flag therefore requires additional scans that ignore it.
    """

    def aggregate_ignoring(
        ignored_flags: Sequence[str], *names: str, **extra_aggs: Column
    ) -> DataFrame:
        base_selection = selection.without(*ignored_flags)
        lines_df = _explode_lines_by_period(star, base_selection, periods)
        agg_df = totals.aggregate_measures(
            lines_df, [*base_selection.by, "period"], *names, **extra_aggs
        )
        for flag in set(ignored_flags) & set(selection.by):
            exploded_df = agg_df.withColumn(flag, explode(lit([False, True])))
            agg_df = selection.only([flag]).filter(exploded_df)
        return agg_df

    if not {RETURN_FLAG, LATE_FLAG} & set(selection.attributes):
        return aggregate_ignoring([], *measures)

    late_rate = ratio(zeroifnull("late"), "kept")
    flag_measures = {
        "late_order_items": zeroifnull("late"),
        "late_delivery_rate": late_rate,
        "on_time_delivery_rate": 1 - late_rate,
        "return_count": zeroifnull("returned"),
        "return_rate": ratio("returned", "selected"),
        "velocity": zeroifnull("speed"),
    }
    regular_measures = [name for name in measures if name not in flag_measures]
    return_flag_aggs = {"kept": totals.net_items(), "returned": totals.return_count()}
    partial_aggs_df = union_by_name(
        aggregate_ignoring([], *regular_measures, selected=totals.total_order_items()),
        aggregate_ignoring([RETURN_FLAG], **return_flag_aggs, speed=totals.velocity()),
        aggregate_ignoring([RETURN_FLAG, LATE_FLAG], late=totals.late_order_items()),
    )
    group_keys = [*selection.by, "period"]
    groups_df = totals.fill_empty_groups(
        coalesce_rows_by_key(partial_aggs_df, group_keys), isnotnull("selected")
    )
    return groups_df.withColumns(flag_measures).select(*group_keys, *measures)


def with_running_sales(
    daily_df: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``sales_mtd`` and ``sales_ytd`` as running sums of ``total_sales`` by ``date_key``."""
    periods = {"sales_mtd": month_key("date_key"), "sales_ytd": year_of("date_key")}
    for name, period in periods.items():
        running_window = Window.partitionBy(*group_keys, period).orderBy("date_key")
        daily_df = daily_df.withColumn(
            name, F.sum("total_sales").over(running_window).cast(MONEY_TOTAL_TYPE)
        )
    return daily_df


def compute_sales_to_date(star: Star, selection: Selection) -> DataFrame:
    """Compute month-to-date and year-to-date sales as of each group's last selected day.

    Groups come from the calendar, so a period without orders still reports year-to-date sales.
    """
    date_selection = selection.only(CALENDAR_ATTRIBUTES)
    base_selection = selection.without(*CALENDAR_ATTRIBUTES)
    dates_df = date_selection.filter(star.calendar.days(star.fact.sparkSession))
    last_days_df = dates_df.groupBy(*date_selection.by).agg(
        F.max("date_key").alias("last_day")
    )
    if months := selection.months(star.calendar):
        star = star.ordered_in(
            {month - offset for month in months for offset in range(month % 100)}
        )
    daily_df = base_selection.across("date_key").totals(star, "total_sales")
    active_years_df = daily_df.select(
        *base_selection.by, year_of("date_key").alias("active_year")
    ).distinct()
    period_ends_df = active_years_df.join(
        broadcast(last_days_df), col("active_year") == year_of("last_day")
    )
    period_ends_df = period_ends_df.withColumn("date_key", col("last_day"))
    running_df = with_running_sales(
        union_by_name(daily_df, period_ends_df), base_selection.by
    )
    return running_df.filter(isnotnull("last_day")).select(
        *selection.by, "sales_mtd", "sales_ytd"
    )


def _explode_lines_by_period(
    star: Star, selection: Selection, periods: Collection[str]
) -> DataFrame:
    """Return one row per selected order line and period in which it matches a selected date.

    For the prior year, dates are shifted forward one year, with 29 February mapped to the 28th.
    Months without orders therefore cannot misalign the comparison, and any calendar column works.
    """
    date_selection = selection.only(CALENDAR_ATTRIBUTES)
    base_selection = selection.without(*CALENDAR_ATTRIBUTES)
    calendar = star.calendar
    key = col(DATE_KEYS[selection.date_role])
    if SHIPPED not in periods and (months := selection.months(calendar)) is not None:
        star = star.ordered_in(
            [*months, *(month - 100 for month in months if PRIOR in periods)]
        )
    next_year_key = (
        when(key % DATE_KEY_YEAR_OFFSET == LEAP_DAY_MMDD, key - 1).otherwise(key)
        + DATE_KEY_YEAR_OFFSET
    )
    date_keys = {
        OWN: key,
        PRIOR: when(calendar.covers(key), next_year_key),
        SHIPPED: "shipping_date_key",
    }
    period_rows = (
        {"period": lit(period), "day": date_keys[period]} for period in periods
    )
    lines_df = explode_rows(base_selection.lines(star), period_rows, keep=["*"])
    needs_valid_date = (
        lit(True) if date_selection.attributes else col("period") == PRIOR
    )
    date_columns = {
        name: CALENDAR_ATTRIBUTES[name](col("day"))
        for name in date_selection.attributes
    }
    return date_selection.filter(
        lines_df.filter(~needs_valid_date | calendar.covers("day")).withColumns(
            date_columns
        )
    )
