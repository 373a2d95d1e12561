"""Executive summary reports: headline KPIs and their trends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    col,
    count_distinct,
    desc,
    desc_nulls_first,
    lag,
    lit,
    make_date,
    zeroifnull,
)

from quaymark.functions import alias_columns
from quaymark.functions.arithmetic import (
    MONEY_TOTAL_TYPE,
    growth_rate,
    percentage,
    rounded_quotient,
)
from quaymark.layers.star import Star
from quaymark.measures import catalog, periods, totals
from quaymark.measures.selection import Selection
from quaymark.operators.ranking import first_per_key
from quaymark.operators.reshape import combine_summaries
from quaymark.sources.storage import checkpoint

HEADLINE_MEASURES = (
    "total_sales",
    "total_profit",
    "total_units_sold",
    "total_order_items",
    "total_orders",
    "total_customers",
    "total_countries",
    "total_markets",
    "total_departments",
    "active_categories",
    "avg_lead_time_days",
    "avg_shipping_delay_days",
    "avg_discount",
    "profit_margin",
    "avg_revenue_per_unit",
    "late_order_items",
    "late_delivery_rate",
    "on_time_delivery_rate",
    "return_count",
    "return_rate",
    "otif_orders",
    "otif_rate",
)
BY_YEAR = Selection(("year",))
MONTH_COLUMNS = ["year", "month_num"]


def headline_kpis(star: Star) -> DataFrame:
    """Return a single row with every base measure computed over the entire star schema."""
    unfiltered = Selection()
    fact_totals = unfiltered.totals(
        star, *(name for name in HEADLINE_MEASURES if name in totals.MEASURES)
    )
    dimension_counts = (
        catalog.member_counts(star, unfiltered, table)
        for table in catalog.MEMBER_COUNTS
    )
    return combine_summaries(fact_totals, *dimension_counts).select(*HEADLINE_MEASURES)


def monthly_report(star: Star, months: int = 6) -> DataFrame:
    """Return revenue, customers, order value, top category and growth for the latest months.

    Growth uses a 12-row lag, so a month without orders shifts the comparison.
    ``sales_and_orders_yoy`` compares by calendar month instead.
    """
    latest_months = checkpoint(
        _monthly_revenue(star).orderBy(desc("month")).limit(months)
    )
    # Distinct counts are expensive, so compute them only for the reported months.
    start_date = latest_months.agg(F.min("month")).first()[0] or star.calendar.last_day
    distinct_counts = (
        star.ordered_between(start_date, star.calendar.last_day)
        .lines(*MONTH_COLUMNS, "category_name", matched=True)
        .groupBy(*MONTH_COLUMNS)
        .agg(
            count_distinct("customer_key").alias("unique_customers"),
            count_distinct("order_id").alias("orders"),
        )
    )
    revenue = latest_months.total_revenue
    prior_revenue = latest_months.earlier_revenue
    report = latest_months.join(distinct_counts, MONTH_COLUMNS).select(
        "month",
        revenue,
        "total_quantity",
        "unique_customers",
        rounded_quotient(revenue, "orders").alias("avg_order_value"),
        latest_months.category_name.alias("top_category"),
        "category_revenue",
        percentage("category_revenue", revenue, MONEY_TOTAL_TYPE).alias(
            "category_contribution_pct"
        ),
        percentage(revenue - prior_revenue, prior_revenue, MONEY_TOTAL_TYPE).alias(
            "yoy_growth_pct"
        ),
    )
    return report.orderBy(desc("month")).limit(months)


def sales_and_orders_yoy(star: Star) -> DataFrame:
    """Compare each calendar month's sales and orders with the same month of the prior year."""
    monthly_totals = Selection(tuple(MONTH_COLUMNS)).totals(
        star, "total_sales", "total_orders"
    )
    yoy_window = Window.partitionBy("month_num").orderBy("year")
    output_cols = []
    for metric in ("sales", "orders"):
        current = col(f"total_{metric}")
        prior = lag(current).over(yoy_window)
        growth = growth_rate(current, prior)
        output_cols += [
            current,
            prior.alias(f"{metric}_py"),
            growth.alias(f"{metric}_yoy_growth"),
        ]
    months = star.calendar.months(monthly_totals.sparkSession)
    return months.join(monthly_totals, MONTH_COLUMNS, "left").select(
        *MONTH_COLUMNS, *output_cols
    )


def kpi_yoy_changes(star: Star) -> DataFrame:
    """Return the current value, prior-year value and growth rate of each KPI card by year."""
    kpi_exprs = {
        name: totals.MEASURES[name]().cast("double")
        for name in catalog.KPI_CARD_MEASURES
    }
    prior_year_window = (
        Window.partitionBy("metric").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        BY_YEAR.totals(star, **kpi_exprs)
        .unpivot("year", list(kpi_exprs), "metric", "current_value")
        .withColumn("prior_value", F.max("current_value").over(prior_year_window))
        .withColumn("yoy_growth", growth_rate("current_value", "prior_value"))
    )


def daily_running_sales(star: Star) -> DataFrame:
    """Return daily, month-to-date and year-to-date sales for every calendar day."""
    sales = Selection(("date_key",)).totals(star, "total_sales")
    daily_sales = star.calendar.days(sales.sparkSession).join(sales, "date_key", "left")
    return periods.with_running_sales(daily_sales).select(
        "full_date", col("total_sales").alias("day_sales"), "sales_mtd", "sales_ytd"
    )


def waterfall(star: Star) -> DataFrame:
    """Return each year's signed waterfall amounts, from gross sales to discounts."""
    steps = catalog.evaluate_measures(
        star, ["waterfall_value"], BY_YEAR.across(catalog.WATERFALL_STEP_COLUMN)
    )
    return steps.withColumnRenamed("waterfall_value", "amount")


def profit_bridge(star: Star) -> DataFrame:
    """Build a yearly bridge from gross sales to profit, with signed amounts and a running total.

    Amounts are stored as reported and do not always reconcile. The residual between net sales and
    gross sales minus discounts is a separate step, so the final total matches profit to the cent.
    """
    gross, discounts, net, profit = (
        zeroifnull(F.sum(name))
        for name in ("gross_sales", "discount_amount", "net_sales", "profit_per_order")
    )
    steps = {
        "Gross Sales": gross,
        "Discounts": -discounts,
        "Unexplained": net - (gross - discounts),
        "Costs": profit - net,
    }
    amounts = {name: amount.cast(MONEY_TOTAL_TYPE) for name, amount in steps.items()}
    step_no = array_position(lit(list(steps)), col("step")).cast("int")
    running_total = F.sum("amount").over(Window.partitionBy("year").orderBy("step_no"))
    return (
        BY_YEAR.totals(star, **amounts)
        .unpivot("year", list(steps), "step", "amount")
        .select("year", step_no.alias("step_no"), "step", "amount")
        .withColumn("running_total", running_total.cast(MONEY_TOTAL_TYPE))
    )


def _monthly_revenue(star: Star) -> DataFrame:
    """Return totals, top category and revenue lagged by 12 rows for each month with order lines."""
    month_window = Window.partitionBy(*MONTH_COLUMNS)
    category_totals = (
        star.lines(*MONTH_COLUMNS, "category_name", matched=True)
        .groupBy(*MONTH_COLUMNS, "category_name")
        .agg(
            *alias_columns(
                category_revenue=F.sum("net_sales"), units=F.sum("order_quantity")
            )
        )
        .withColumn(
            "total_revenue",
            F.sum("category_revenue").over(month_window).cast(MONEY_TOTAL_TYPE),
        )
        .withColumn("total_quantity", F.sum("units").over(month_window))
    )
    sort_order = [desc_nulls_first("category_revenue"), asc_nulls_last("category_name")]
    return (
        first_per_key(category_totals, MONTH_COLUMNS, sort_order)
        .withColumn("month", make_date(*MONTH_COLUMNS, lit(1)))
        .withColumn(
            "earlier_revenue", lag("total_revenue", 12).over(Window.orderBy("month"))
        )
    )
