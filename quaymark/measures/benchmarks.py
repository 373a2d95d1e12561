"""Measures that compare all categories, segments or regions within a selection.

Each measure ignores any grouping or filter on the attribute it compares, and returns one row per
remaining group. Window functions run over aggregates, never over order lines.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    asc,
    asc_nulls_last,
    avg,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    greatest,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from quaymark.functions import alias_columns
from quaymark.functions.arithmetic import ratio
from quaymark.layers.dimensions import GEOGRAPHY
from quaymark.layers.star import Star
from quaymark.measures import totals
from quaymark.measures.selection import RETURN_FLAG, Selection
from quaymark.operators.joins import left_join_null_safe
from quaymark.operators.ranking import first_per_key
from quaymark.operators.reshape import union_by_name

CATEGORY = "category_name"
SEGMENT = "customer_segment"
REGION = "order_region"
FASTEST_CATEGORIES = 5


def top_category(star: Star, selection: Selection) -> DataFrame:
    """Return the best-selling category, with its share of unfiltered sales and of group sales.

    Ties go to the category whose name sorts last.
    """
    group_keys = selection.without(CATEGORY).by
    sales_df = (
        selection.across(CATEGORY)
        .totals(star, "total_sales")
        .dropna(subset="total_sales")
    )
    top_category_df = sales_df.groupBy(*group_keys).agg(
        *alias_columns(
            best=F.max(struct("total_sales", CATEGORY)),
            group_sales=F.sum("total_sales"),
        )
    )
    return top_category_df.withColumn(
        "all_sales", star.fact.agg(totals.total_sales()).scalar()
    ).select(
        *group_keys,
        *alias_columns(
            top_category=f"best.{CATEGORY}",
            category_sales="best.total_sales",
            top_category_share=ratio("best.total_sales", "all_sales"),
            share_within_group=ratio("best.total_sales", "group_sales"),
        ),
    )


def count_customers_by_segment(star: Star, selection: Selection) -> DataFrame:
    """Count ``segment_customers`` per group and segment, and ``total_customers`` per group.

    Each customer has one segment, so customers are deduplicated before the segment lookup.
    """
    base_selection = selection.without(SEGMENT)
    customers_df = (
        base_selection.lines(star)
        .select(*base_selection.across("customer_key").by)
        .distinct()
    )
    group_window = Window.partitionBy(*base_selection.by)
    return (
        star.describe(customers_df, [SEGMENT])
        .groupBy(*base_selection.by, SEGMENT)
        .agg(count("*").alias("segment_customers"))
        .withColumn("total_customers", F.sum("segment_customers").over(group_window))
    )


def top_segment(star: Star, selection: Selection) -> DataFrame:
    """Return the segment with the most customers and its share. Ties go to the last by name."""
    group_keys = selection.without(SEGMENT).by
    sort_order = [desc("segment_customers"), desc_nulls_last(SEGMENT)]
    return (
        first_per_key(
            count_customers_by_segment(star, selection), group_keys, sort_order
        )
        .withColumnRenamed(SEGMENT, "top_segment")
        .withColumn("top_segment_share", ratio("segment_customers", "total_customers"))
    )


def with_segment_measures(
    groups_df: DataFrame, star: Star, selection: Selection
) -> DataFrame:
    """Add ``top_segment`` across all segments, and the selected ones' combined and largest shares."""
    group_keys = selection.without(SEGMENT).by
    segment_struct = struct(
        col("segment_customers").alias("size"), col(SEGMENT).alias("name")
    )
    grouped = count_customers_by_segment(star, selection).groupBy(*group_keys)
    stats_df = grouped.agg(
        *alias_columns(
            segments=collect_list(segment_struct), everyone=F.max("total_customers")
        )
    )

    def is_selected(segment: Column) -> Column:
        if SEGMENT in selection.by:
            return segment["name"].eqNullSafe(col(SEGMENT))
        return selection.allows(SEGMENT, segment["name"])

    selected_sizes = F.filter("segments", is_selected)["size"]
    selected_total = aggregate(
        selected_sizes, lit(0).cast("bigint"), lambda acc, size: acc + size
    )
    return left_join_null_safe(groups_df, stats_df, group_keys).select(
        *groups_df.columns,
        *alias_columns(
            top_segment=array_max("segments")["name"],
            segment_share=ratio(selected_total, "everyone"),
            top_segment_share=ratio(array_max(selected_sizes), "everyone"),
        ),
    )


def weakest_region(star: Star, selection: Selection) -> DataFrame:
    """Return the lowest-OTIF region among those with orders. Ties go to the first by name."""
    regions_df = selection.across(REGION).totals(
        star, "total_orders", "otif_orders", "otif_rate"
    )
    sort_order = [asc("otif_rate"), asc_nulls_last(REGION)]
    lowest_otif_df = first_per_key(regions_df, selection.without(REGION).by, sort_order)
    return lowest_otif_df.withColumnRenamed(REGION, "weakest_region")


def with_region_sales_rank(
    groups_df: DataFrame, star: Star, selection: Selection
) -> DataFrame:
    """Add the rank of each group's ``total_sales`` relative to the sales of all regions.

    Regions without sales count as 0, so they rank above a negative total.
    """
    benchmark_df = selection.across(REGION).totals(
        star, "total_sales", is_rival=lit(True)
    )
    sales = zeroifnull("total_sales")
    is_benchmark = col("is_rival")
    group_window = Window.partitionBy(*selection.without(REGION).by)
    # A group sorts before benchmark rows with equal sales, so only strictly higher sales count.
    num_higher = count_if(is_benchmark).over(
        group_window.orderBy(sales.desc(), is_benchmark)
    )
    num_regions = star.table(GEOGRAPHY.table).agg(count_distinct(REGION)).scalar()
    num_without_sales = num_regions - count_if(is_benchmark & isnotnull(REGION)).over(
        group_window
    )
    rank = 1 + num_higher + when(sales < 0, num_without_sales).otherwise(0)
    combined_df = union_by_name(
        groups_df.withColumn("is_rival", lit(False)), benchmark_df
    )
    ranked_df = combined_df.withColumn("region_sales_rank", rank.cast("int"))
    return ranked_df.filter(~is_benchmark).select(
        *groups_df.columns, "region_sales_rank"
    )


def velocity_cards(star: Star, selection: Selection) -> DataFrame:
    """Return KPI card text for the fastest categories' mean velocity and the slowest category."""
    group_keys = selection.without(CATEGORY, RETURN_FLAG).by
    units = totals.net_units().cast("decimal(38,22)")
    velocity_df = (
        selection.without(RETURN_FLAG)
        .across(CATEGORY)
        .totals(star, speed=units / greatest(totals.active_days(), lit(1)))
    )
    rank = F.rank().over(Window.partitionBy(*group_keys).orderBy(desc("speed")))
    avg_top_velocity = avg(when(col("place") <= FASTEST_CATEGORIES, col("speed")))
    card_columns = alias_columns(
        # Round off precision error first, so repeating decimals can still average to an exact half.
        avg_sales_velocity=_format_units_per_day(F.round(avg_top_velocity, 20)),
        slowest_sales_velocity=_format_units_per_day(F.min("speed")),
        slowest_category=F.max(struct("place", CATEGORY))[CATEGORY],
    )
    return velocity_df.withColumn("place", rank).groupBy(*group_keys).agg(*card_columns)


def _format_units_per_day(velocity: Column) -> Column:
    return concat(F.round(velocity, 2).cast("string"), lit(" Units/Day"))
