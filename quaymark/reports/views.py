"""The six gold view definitions, shared by DataFrame jobs and the published catalog.

They are written in SQL because catalog views require it. Ratios use decimal arithmetic and are
cast to two decimal places, which rounds half away from zero.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_first

from quaymark.layers.star import Star
from quaymark.measures.totals import FAILS_OTIF


@dataclass(frozen=True)
class View:
    """A query over ``lines``, the fact rows with a match in the dimensions of ``attributes``.

    ``listed_by`` is the display sort order of a KPI view; the export has none. ``headline``
    names the volume and KPI columns of a monthly view.
    """

    name: str
    attributes: tuple[str, ...]
    query: str
    listed_by: str | None = None
    headline: tuple[str, str] | None = None
    with_returns: bool = False

    def sql(self, lines_query: str) -> str:
        """Build the full SQL statement, using ``lines_query`` for the ``lines`` CTE."""
        where_clause = (
            "" if self.with_returns else "WHERE NOT is_return_or_cancellation"
        )
        return f"WITH lines AS ({lines_query} {where_clause}) {self.query}"

    def over(self, star: Star) -> DataFrame:
        """Return the view as a DataFrame over the given star schema."""
        lines = star.lines(*self.attributes, matched=True)
        return lines.sparkSession.sql(self.sql("SELECT * FROM {source}"), source=lines)


DELIVERY_PERFORMANCE = View(
    "vw_delivery_performance",
    ("year", "month_num", "market", "order_region", "shipping_mode"),
    """
    SELECT year, month_num, date_format(make_date(year, month_num, 1), 'MMMM') AS month_name,
           market, order_region, shipping_mode,
           items AS total_order_items,
           late AS total_late_orders,
           CAST(100BD * late / items AS DECIMAL(5, 2)) AS late_delivery_rate_pct,
           CAST(100BD * (items - late) / items AS DECIMAL(5, 2)) AS on_time_delivery_rate,
           CAST(try_divide(1BD * delay_days, delays) AS DECIMAL(12, 2)) AS avg_shipping_delay_days
    FROM (SELECT year, month_num, market, order_region, shipping_mode,
                 count(*) AS items, count_if(is_late_delivery) AS late,
                 sum(shipping_delay_days) AS delay_days, count(shipping_delay_days) AS delays
          FROM lines GROUP BY ALL)
    """,
    listed_by="year, month_num, market, order_region, shipping_mode",
    headline=("total_order_items", "late_delivery_rate_pct"),
)

OTIF = View(
    "vw_otif",
    ("year", "month_num"),
    f"""
    SELECT year, month_num, count(*) AS total_orders, count_if(NOT failed) AS otif_orders,
           CAST(100BD * count_if(NOT failed) / count(*) AS DECIMAL(5, 2)) AS otif_rate_pct
    FROM (SELECT year, month_num, order_id, any({FAILS_OTIF}) AS failed FROM lines GROUP BY ALL)
    GROUP BY ALL
    """,
    listed_by="year, month_num",
    headline=("total_orders", "otif_rate_pct"),
    with_returns=True,
)

SHIPPING_COST_EFFICIENCY = View(
    "vw_shipping_cost_efficiency",
    ("year", "month_num", "shipping_mode", "market"),
    """
    SELECT * EXCEPT (rates, rated_items, units),
           CAST(try_divide(100 * total_profit, total_sales) AS DECIMAL(22, 2)) AS profit_margin_pct,
           CAST(try_divide(100 * rates, rated_items) AS DECIMAL(12, 2)) AS avg_discount_rate,
           CAST(try_divide(total_sales, units) AS DECIMAL(22, 2)) AS avg_revenue_per_unit
    FROM (SELECT year, month_num, shipping_mode, market, count(*) AS total_order_items,
                 sum(net_sales) AS total_sales, sum(profit_per_order) AS total_profit,
                 sum(discount_rate) AS rates, count(discount_rate) AS rated_items,
                 sum(order_quantity) AS units
          FROM lines GROUP BY ALL)
    """,
    listed_by="year, month_num, shipping_mode, market",
    headline=("total_order_items", "profit_margin_pct"),
)

# A month's active days fit in one bitmask, which avoids the extra shuffle of a distinct count.
PRODUCT_VELOCITY = View(
    "vw_product_velocity",
    ("year", "month_num", "day_of_month", "category_name", "department_name"),
    """
    SELECT * EXCEPT (total_sales),
           CAST(1BD * total_units_sold / active_days AS DECIMAL(22, 2))
               AS sales_velocity_unit_per_day,
           total_sales,
           rank() OVER (PARTITION BY year, month_num ORDER BY total_sales DESC NULLS FIRST)
               AS category_rank_by_sales
    FROM (SELECT category_name, department_name, year, month_num,
                 bigint(bit_count(bit_or(shiftleft(1L, day_of_month)))) AS active_days,
                 sum(order_quantity) AS total_units_sold, sum(net_sales) AS total_sales
          FROM lines GROUP BY ALL)
    """,
    listed_by="year, month_num, category_rank_by_sales",
    headline=("total_units_sold", "sales_velocity_unit_per_day"),
)

REGIONAL_PERFORMANCE = View(
    "vw_regional_performance",
    ("market", "order_region", "order_country", "customer_segment"),
    """
    SELECT * EXCEPT (lead_days, timed_items, late),
           CAST(try_divide(1BD * lead_days, timed_items) AS DECIMAL(12, 2)) AS avg_lead_time_days,
           CAST(100BD * late / total_order_items AS DECIMAL(5, 2)) AS late_delivery_rate
    FROM (SELECT market, order_region, order_country, customer_segment,
                 count(DISTINCT order_id) AS total_orders, count(*) AS total_order_items,
                 sum(net_sales) AS total_sales, sum(profit_per_order) AS total_profit,
                 sum(days_shipping_actual) AS lead_days, count(days_shipping_actual) AS timed_items,
                 count_if(is_late_delivery) AS late
          FROM lines GROUP BY ALL)
    """,
    listed_by="total_sales DESC",
)

EXPORTED_ATTRIBUTES = (
    "order_date",
    "shipping_date",
    "customer_segment",
    "customer_country",
    "category_name",
    "department_name",
    "market",
    "order_region",
    "order_country",
    "shipping_mode",
)
FLAT_EXPORT = View(
    "vw_powerbi_export",
    EXPORTED_ATTRIBUTES,
    f"""
    SELECT order_item_id, order_id, {", ".join(EXPORTED_ATTRIBUTES)},
           net_sales, order_quantity, profit_per_order, discount_amount,
           days_shipping_actual, days_shipping_scheduled, shipping_delay_days,
           is_late_delivery, is_return_or_cancellation, delivery_status, order_status
    FROM lines
    """,
    with_returns=True,
)

VIEWS = (
    DELIVERY_PERFORMANCE,
    OTIF,
    SHIPPING_COST_EFFICIENCY,
    PRODUCT_VELOCITY,
    REGIONAL_PERFORMANCE,
    FLAT_EXPORT,
)


def top_categories_per_month(star: Star, top: int = 5) -> DataFrame:
    """Return each month's top categories by sales from the velocity view, including ties."""
    top_categories = PRODUCT_VELOCITY.over(star).filter(
        col("category_rank_by_sales") <= top
    )
    dimension_cols = ("year", "month_num", "category_name", "department_name")
    return top_categories.select(
        *dimension_cols, "total_sales", "category_rank_by_sales"
    )


def top_regional_sales(star: Star, top: int = 20) -> DataFrame:
    """Return the rows of the regional view with the highest sales."""
    tiebreakers = (asc_nulls_last(name) for name in REGIONAL_PERFORMANCE.attributes)
    regional_totals = REGIONAL_PERFORMANCE.over(star)
    return regional_totals.orderBy(desc_nulls_first("total_sales"), *tiebreakers).limit(
        top
    )
