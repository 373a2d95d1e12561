"""Queries for the dashboard's cards, charts and tables, and for follow-up analyses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quaymark.layers.star import Star
from quaymark.measures import benchmarks, catalog
from quaymark.measures.selection import Selection
from quaymark.plans import marts
from quaymark.reports import (
    backlog,
    delivery,
    executive,
    markets,
    modes,
    orders,
    products,
    reviews,
)
from quaymark.reports.executive import BY_YEAR
from quaymark.sources.warehouse import Warehouse

CHANGE_DAY = date(2018, 7, 1)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise the headline measures as a cube over year, market, segment and shipping mode.

    Any slicer can be left unfiltered, so every dashboard selection has a precomputed row.
    """
    star = Star.from_folder(spark, data_dir)
    return marts.store_dashboard(Warehouse.fresh(spark, "dashboard"), star)


def measures_on_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all 54 business measures by year, region and segment.

    For other groupings, filters or date roles, use ``catalog.evaluate_measures`` or the
    ``measures`` command.
    """
    group_by = ("year", "order_region", "customer_segment")
    selection = Selection(
        group_by, filters={catalog.WATERFALL_STEP_COLUMN: ["Gross Sales"]}
    )
    return catalog.evaluate_measures(
        Star.from_folder(spark, data_dir), catalog.MEASURES, selection
    )


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every base measure over the full star schema as a single row.

    These are the summary page's card values with no slicers applied.
    """
    return executive.headline_kpis(Star.from_folder(spark, data_dir))


def sales_orders_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly sales and orders year over year.

    Months without orders are included, so they appear as gaps and comparisons stay aligned.
    """
    return executive.sales_and_orders_yoy(Star.from_folder(spark, data_dir))


def kpi_yoy_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-over-year change for the ten KPI cards.

    Each row feeds the badge that shows whether a KPI is rising or falling.
    """
    return executive.kpi_yoy_changes(Star.from_folder(spark, data_dir))


def sales_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-to-date and year-to-date sales for every calendar day.

    Totals are carried forward on days without orders, so the series has no gaps.
    """
    return executive.daily_running_sales(Star.from_folder(spark, data_dir))


def sales_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's gross sales and discounts as signed waterfall steps.

    The rows can be charted directly to show the revenue lost to discounts.
    """
    return executive.waterfall(Star.from_folder(spark, data_dir))


def sales_profit_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly bridge from gross sales to profit: discounts, unexplained amounts, costs.

    The running total reconciles exactly to the year's profit.
    """
    return executive.profit_bridge(Star.from_folder(spark, data_dir))


def top_category_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's best-selling category with its share of yearly and overall sales.

    A high share means that revenue is concentrated in one category.
    """
    cards = benchmarks.top_category(Star.from_folder(spark, data_dir), BY_YEAR)
    return cards.withColumnRenamed("share_within_group", "share_within_year")


def top_segment_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segment with the most customers in each year and market.

    Ranking by customer count instead of revenue keeps one large buyer from skewing the result.
    """
    return benchmarks.top_segment(
        Star.from_folder(spark, data_dir), BY_YEAR.across("market")
    )


def weakest_region_otif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region with the lowest on-time-in-full rate in each year.

    The order count is included because a small region can rank last by chance.
    """
    return benchmarks.weakest_region(Star.from_folder(spark, data_dir), BY_YEAR)


def velocity_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's mean velocity of the five fastest categories, and the slowest category.

    Velocities are formatted as display strings such as ``12.50 Units/Day``.
    """
    return benchmarks.velocity_cards(Star.from_folder(spark, data_dir), BY_YEAR)


def late_rate_by_date_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly late rate by order date and by shipping date.

    Order date shows which orders were affected; shipping date shows when fulfilment fell behind.
    """
    return delivery.late_rate_by_date_role(Star.from_folder(spark, data_dir))


def otif_trend_vs_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the on-time-in-full rate by year, quarter and month with the 85% target.

    An order that spans two months counts once in its quarter, so the levels support drill-down.
    """
    return delivery.otif_trend(Star.from_folder(spark, data_dir))


def late_rate_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late rates by region and shipping mode, with totals.

    High rates across a row indicate a regional problem; down a column, a shipping mode problem.
    """
    return delivery.late_rate_matrix(Star.from_folder(spark, data_dir))


def late_rate_change_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the yearly change in late rate into rate and mix effects by shipping mode.

    This separates real delivery improvements from volume shifting to a more reliable mode.
    """
    return delivery.late_rate_change(Star.from_folder(spark, data_dir))


def segment_late_rate_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarterly spread of late rates across segments and its statistical significance.

    While the rates stay close, there is no benefit in targeting a single customer segment.
    """
    return delivery.late_rate_spread(Star.from_folder(spark, data_dir))


def shipping_mode_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order share, margin, discount, delay and reliability for each shipping mode.

    Profitability indicates whether an unreliable mode should be improved or discontinued.
    """
    return modes.scorecard(Star.from_folder(spark, data_dir))


def mode_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shipping mode scorecard for each quarter.

    This shows whether a mode maintains its reliability and margin as volume shifts to it.
    """
    return modes.scorecard(Star.from_folder(spark, data_dir), BY_YEAR.across("quarter"))


def promise_window_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate each mode's late and on-time-in-full rates with up to three extra promised days.

    This estimates the effect of renegotiating lead times before making operational changes.
    """
    return modes.promise_windows(
        Star.from_folder(spark, data_dir), extra_days=[0, 1, 2, 3]
    )


def achievable_promise_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest lead time met by 85% of past order lines, per mode and region.

    This is the number of days to quote at checkout if operations do not change.
    """
    return modes.achievable_promises(
        Star.from_folder(spark, data_dir), delivery.OTIF_TARGET
    )


def change_impact_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each mode's reliability and margin in the 90 days before and from 1 July 2018.

    A process change is successful if it reduces delay without reducing margin.
    """
    return modes.change_impact(Star.from_folder(spark, data_dir), CHANGE_DAY)


def region_intervention_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's late rate and lead time in the 90 days before and from 1 July 2018.

    An intervention is successful if the region improves more than the other regions.
    """
    return reviews.region_intervention(Star.from_folder(spark, data_dir), CHANGE_DAY)


def discount_policy_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's discount and margin in the 90 days before and from 1 July 2018.

    A new discount policy is successful if both move towards those of the other categories.
    """
    return reviews.discount_policy(Star.from_folder(spark, data_dir), CHANGE_DAY)


def shipping_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unshipped order backlog and its overdue portion by day and shipping mode.

    A growing backlog reveals a bottleneck earlier than the late rate does.
    """
    return backlog.daily_backlog(Star.from_folder(spark, data_dir))


def category_strategy_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return velocity, margin, profit per unit and order value by category and month.

    Year over year, high-volume categories must maintain margin and high-value ones order value.
    """
    return products.strategy_trend(Star.from_folder(spark, data_dir))


def category_discount_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare discount and margin for each category.

    A category ranked first on both (highest discount, lowest margin) needs a policy review.
    """
    return products.discount_vs_margin(Star.from_folder(spark, data_dir))


def category_sales_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by sales and by velocity.

    A difference between the ranks shows whether a category is driven by order value or by volume.
    """
    return products.category_ranking(Star.from_folder(spark, data_dir))


def category_velocity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly velocity of the five best-selling categories.

    Months without sales are filled with 0 so that charts do not interpolate across them.
    """
    return products.velocity_trend(Star.from_folder(spark, data_dir))


def department_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by department and category.

    Each row includes its share of the parent level, which sets its tile size in a treemap.
    """
    return products.product_hierarchy_rollup(Star.from_folder(spark, data_dir))


def return_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise returns and cancellations by year and category.

    Cancellations, suspected fraud and refunds are counted separately, as they need different fixes.
    """
    return products.return_rates(Star.from_folder(spark, data_dir))


def region_sales_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all regions by sales within each year.

    Regions without sales are included so that lost markets remain visible.
    """
    return markets.region_ranking(Star.from_folder(spark, data_dir))


def region_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions for a delivery review by late rate times order count.

    Only regions with at least the mean order count are ranked, since fixes there help the most.
    """
    return markets.region_priority(Star.from_folder(spark, data_dir))


def sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, orders and customers by destination country for the map.

    Order lines with an unknown destination get their own row, so the result sums to total sales.
    """
    return markets.country_totals(Star.from_folder(spark, data_dir))


def segment_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer share, sales and late rate by segment.

    Similar late rates rule out customer segment as a cause of late deliveries.
    """
    return markets.segment_breakdown(Star.from_folder(spark, data_dir))


def approx_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and customers by market and month, quarter or year.

    Monthly sketches are stored and then merged, avoiding a second fact scan for longer periods.
    """
    star = Star.from_folder(spark, data_dir)
    sketches = marts.store_sketches(Warehouse.fresh(spark, "sketches"), star)
    return markets.distinct_estimates(sketches)


def order_drill_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill through to the 2017 orders of corporate customers in the Veldmark market.

    This traces an unexpected aggregate to its underlying orders.
    """
    filters = {
        "year": [2017],
        "market": ["Veldmark"],
        "customer_segment": ["Corporate"],
    }
    return orders.drill_through(Star.from_folder(spark, data_dir), filters)


def order_fulfilment_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's on-time-in-full status and any failure reason.

    Late orders are a logistics issue, while incomplete orders are a sales or inventory issue.
    """
    return orders.fulfilment_outcomes(Star.from_folder(spark, data_dir))
