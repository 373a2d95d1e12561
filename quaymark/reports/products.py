"""Product performance reports: sales, velocity, discounts and returns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    desc,
    isnotnull,
    lit,
    map_from_entries,
    rank,
    struct,
    when,
    zeroifnull,
)

from quaymark.functions import alias_columns
from quaymark.functions.arithmetic import MONEY_TOTAL_TYPE, ratio
from quaymark.functions.dates import month_of, year_of
from quaymark.layers.silver import CANCELED, SUSPECTED_FRAUD
from quaymark.layers.star import Star
from quaymark.measures import totals
from quaymark.measures.selection import Selection
from quaymark.operators.joins import left_join_null_safe
from quaymark.operators.reshape import union_by_name

BY_CATEGORY = Selection(("category_name",))


def discount_vs_margin(star: Star) -> DataFrame:
    """Rank categories by average discount (highest first) and profit margin (lowest first)."""
    categories = BY_CATEGORY.totals(
        star, "total_sales", "avg_discount", "profit_margin"
    )
    discount = categories.avg_discount
    margin = categories.profit_margin
    return categories.withColumns(
        {
            "discount_rank": when(
                discount.isNotNull(), _category_rank(discount.desc_nulls_last())
            ),
            "low_margin_rank": when(
                margin.isNotNull(), _category_rank(margin.asc_nulls_last())
            ),
        }
    )


def category_ranking(star: Star) -> DataFrame:
    """Rank categories by sales and by velocity to distinguish high value from high volume."""
    grand_total_sales = F.sum("total_sales").over(Window.partitionBy())
    return BY_CATEGORY.totals(star, "total_sales", "total_orders", "velocity").select(
        "category_name",
        "total_sales",
        ratio("total_sales", grand_total_sales).alias("sales_share"),
        ratio("total_sales", "total_orders").alias("avg_order_value"),
        "velocity",
        _category_rank(zeroifnull("total_sales").desc()).alias("sales_rank"),
        _category_rank(desc("velocity")).alias("velocity_rank"),
    )


def strategy_trend(star: Star) -> DataFrame:
    """Return velocity, margin, profit per unit and order value per category and calendar month.

    The two change columns are year-over-year differences, null unless both months have order lines.
    """
    date_key = col("order_date_key")
    date_parts = {"year": year_of, "month_num": month_of}
    # Lines outside the calendar get a null month, so their category still appears in the output.
    lines = star.lines("category_name").withColumns(
        {
            name: when(star.calendar.covers(date_key), extract(date_key))
            for name, extract in date_parts.items()
        }
    )
    group_cols = ["category_name", *date_parts]
    measures = {
        "velocity": totals.velocity(),
        "total_sales": totals.total_sales(),
        "total_orders": totals.total_orders(),
        "profit_margin": totals.profit_margin(),
        "profit_per_unit": ratio(totals.total_profit(), totals.total_units_sold()),
        "avg_order_value": ratio(totals.total_sales(), totals.total_orders()),
    }
    map_entry = when(isnotnull("year"), struct(struct(*date_parts), struct(*measures)))
    categories = (
        totals.aggregate_measures(lines, group_cols, **measures)
        .groupBy("category_name")
        .agg(map_from_entries(collect_list(map_entry)).alias("sold"))
    )

    def lookup_month(years_back: int) -> Column:
        return col("sold")[
            struct((col("year") - years_back).alias("year"), "month_num")
        ]

    yoy_changes = {
        "margin_change": "profit_margin",
        "order_value_change": "avg_order_value",
    }
    current_measures = {
        name: when(lookup_month(0).isNull(), 0).otherwise(lookup_month(0)[name])
        for name in measures
    }
    return star.calendar.in_every_month(categories).select(
        *group_cols,
        *alias_columns(
            **current_measures | {"total_sales": lookup_month(0)["total_sales"]}
        ),
        *(
            (lookup_month(0)[measure] - lookup_month(1)[measure]).alias(name)
            for name, measure in yoy_changes.items()
        ),
    )


def velocity_trend(star: Star, top: int = 5) -> DataFrame:
    """Return velocity per calendar month for the top categories by sales, including ties."""
    top_categories = (
        BY_CATEGORY.totals(star, "total_sales")
        .dropna(subset="total_sales")
        .withColumn("place", _category_rank(desc("total_sales")))
        .filter(col("place") <= top)
        .select("category_name")
    )
    monthly = Selection(("category_name", "year", "month_num"))
    measures = {
        "units_sold": totals.net_units(),
        "active_days": totals.active_days(),
        "velocity": totals.velocity(),
    }
    sales = monthly.totals(star.kept(), **measures)
    return left_join_null_safe(
        star.calendar.in_every_month(top_categories), sales, monthly.by
    ).fillna(0, list(measures))


def product_hierarchy_rollup(star: Star) -> DataFrame:
    """Roll up sales by category, department and grand total, with each row's share of its parent."""
    hierarchy_cols = ("department_name", "category_name")
    categories = Selection(hierarchy_cols).totals(
        star, "total_order_items", "total_sales"
    )
    aggregates = alias_columns(
        total_order_items=zeroifnull(F.sum("total_order_items")),
        total_sales=F.sum("total_sales").cast(MONEY_TOTAL_TYPE),
    )
    levels = {
        "category": categories,
        "department": categories.groupBy("department_name").agg(*aggregates),
        "total": categories.agg(*aggregates),
    }
    rollup = union_by_name(
        *(df.withColumn("row_level", lit(name)) for name, df in levels.items())
    )

    def get_level_sales(row_level: str, *partition_cols: str) -> Column:
        sales = when(col("row_level") == row_level, col("total_sales"))
        return F.max(sales).over(Window.partitionBy(*partition_cols))

    department_sales = when(
        col("row_level") == "category", get_level_sales("department", "department_name")
    )
    share = ratio(
        "total_sales", department_sales.otherwise(get_level_sales("total"))
    ).alias("share_of_parent")
    return rollup.select(
        "row_level", *hierarchy_cols, "total_order_items", "total_sales", share
    )


def return_rates(star: Star) -> DataFrame:
    """Count returned or cancelled order lines per year and category, broken down by cause."""
    canceled_count, fraud_count = (
        count_if(col("is_return_or_cancellation") & (col("order_status") == status))
        for status in (CANCELED, SUSPECTED_FRAUD)
    )
    return Selection(("year", "category_name")).totals(
        star,
        "total_order_items",
        "return_count",
        "return_rate",
        canceled_items=canceled_count,
        fraud_items=fraud_count,
        refunded_items=totals.return_count() - canceled_count - fraud_count,
    )


def _category_rank(order_by: Column) -> Column:
    """Rank across all categories. Ties share a rank and leave a gap after it."""
    return rank().over(Window.orderBy(order_by))
