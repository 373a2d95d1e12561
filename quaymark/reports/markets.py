"""Reports by region, country, market and customer segment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    make_date,
    trunc,
    when,
    zeroifnull,
)

from quaymark.functions.arithmetic import MONEY_TOTAL_TYPE, ratio
from quaymark.functions.dates import year_of
from quaymark.layers.dimensions import GEOGRAPHY
from quaymark.layers.star import Star
from quaymark.measures import totals
from quaymark.measures.selection import Selection
from quaymark.operators.reshape import explode_rows, union_by_name
from quaymark.quality.estimates import SKETCH_BITS


def region_ranking(star: Star) -> DataFrame:
    """Rank regions by sales for each calendar year, including regions with no sales."""
    order_year = when(star.calendar.covers("order_date_key"), year_of("order_date_key"))
    sales = (
        star.lines("order_region")
        .groupBy("order_region", order_year.alias("sold_in"))
        .agg(totals.total_sales().alias("sales"))
    )
    regions = union_by_name(sales, star.table(GEOGRAPHY.table).select("order_region"))
    yearly_sales = F.sum(when(col("sold_in") == col("year"), col("sales")))
    rank_window = Window.partitionBy("year").orderBy(zeroifnull("total_sales").desc())
    return (
        star.calendar.in_every_year(regions)
        .groupBy("year", "order_region")
        .agg(yearly_sales.cast(MONEY_TOTAL_TYPE).alias("total_sales"))
        .withColumn("sales_rank", F.rank().over(rank_window))
    )


def region_priority(star: Star, min_orders: int | None = None) -> DataFrame:
    """Rank regions for review by late rate multiplied by order count.

    Only regions with at least ``min_orders`` orders (default: the mean across regions) are ranked.
    """
    late_times_orders = (
        totals.late_order_items().cast("decimal(16,0)") * totals.total_orders()
    )
    regions = Selection(("order_region",)).totals(
        star,
        "total_orders",
        "late_delivery_rate",
        impact=ratio(late_times_orders, totals.net_items()),
    )
    mean_orders = avg("total_orders").over(Window.partitionBy())
    threshold = mean_orders if min_orders is None else min_orders
    rank = F.rank().over(Window.partitionBy("is_high_volume").orderBy(desc("impact")))
    flagged_regions = regions.withColumn(
        "is_high_volume", regions.total_orders >= threshold
    )
    return flagged_regions.withColumn(
        "priority_rank", when(flagged_regions.is_high_volume, rank)
    )


def country_totals(star: Star) -> DataFrame:
    """Aggregate sales, orders and customers by destination country."""
    by_country = Selection(("order_country",))
    return by_country.totals(star, "total_sales", "total_orders", "total_customers")


def segment_breakdown(star: Star) -> DataFrame:
    """Return customer share, orders, sales and late rate for each customer segment."""
    measures = ("total_orders", "total_sales", "late_delivery_rate")
    segments = Selection(("customer_segment",)).totals(
        star, "total_customers", *measures
    )
    # Each customer belongs to exactly one segment, so the distinct counts are additive.
    all_customers = F.sum("total_customers").over(Window.partitionBy())
    share = ratio("total_customers", all_customers).alias("segment_share")
    return segments.select("customer_segment", "total_customers", share, *measures)


def monthly_sketches(star: Star) -> DataFrame:
    """Build fixed-size HyperLogLog sketches of orders and customers per market and month."""
    return Selection(("market", "year", "month_num")).totals(
        star,
        "total_order_items",
        orders=hll_sketch_agg("order_id", SKETCH_BITS),
        customers=hll_sketch_agg("customer_key", SKETCH_BITS),
    )


def distinct_estimates(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate orders and customers by market and month/quarter/year."""
    month_start = make_date("year", "month_num", lit(1))
    periods = (
        {
            "period_type": lit(period_type),
            "period_start": trunc(month_start, period_type),
        }
        for period_type in ("month", "quarter", "year")
    )
    return (
        explode_rows(sketches, periods, keep=sketches.columns)
        .groupBy("market", "period_type", "period_start")
        .agg(
            F.sum("total_order_items").alias("total_order_items"),
            hll_sketch_estimate(hll_union_agg("orders")).alias("approx_orders"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        )
    )
