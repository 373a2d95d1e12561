"""KPI views, reports and diagnostics built on the stored star schema."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from quaymark.layers.star import FACT_TABLE, Star
from quaymark.plans import marts, publish, stages
from quaymark.reports import crosscheck, delivery, executive, modes, orders, views
from quaymark.reports.modes import FIRST_CLASS, SECOND_CLASS
from quaymark.sources.warehouse import Warehouse, read_table


def kpi_views_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema and its six views, and return the row count of each object.

    This final smoke test reveals missing or empty objects before BI tools connect.
    """
    publish.publish_folder(
        Warehouse.fresh(spark, "publish"), data_dir, publish.TRIAL_DATABASE
    )
    return publish.smoke_test_views(spark, publish.TRIAL_DATABASE)


def kpi_views_month_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and publish the star schema, then query the four monthly views for March 2017.

    This mimics a BI filter. Partition pruning skips other months, and no republishing is needed.
    """
    warehouse = Warehouse.fresh(spark, "views")
    database = f"{publish.TRIAL_DATABASE}_{uuid4().hex}"
    stages.import_star(warehouse, Star.from_folder(spark, data_dir))
    publish.publish_warehouse(warehouse, database)
    return publish.read_monthly_views(spark, 2017, 3, database)


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late rate, on-time rate and mean delay by month, market, region and shipping mode.

    This shows where late deliveries occur. Returned and cancelled order lines are excluded.
    """
    return views.DELIVERY_PERFORMANCE.over(Star.from_folder(spark, data_dir))


def otif_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each month's orders that were on time and in full (OTIF).

    Customers judge whole orders, so one late, returned or cancelled line fails the entire order.
    """
    return views.OTIF.over(Star.from_folder(spark, data_dir))


def shipping_cost_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, margin, discount and revenue per unit by month, shipping mode and market.

    Freight cost is not recorded, so margin is a proxy. Returns and cancellations are excluded.
    """
    return views.SHIPPING_COST_EFFICIENCY.over(Star.from_folder(spark, data_dir))


def product_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units per selling day and sales rank by category and month.

    Inventory is not recorded, so velocity is a proxy for turnover. Returns and cancellations are
    excluded.
    """
    return views.PRODUCT_VELOCITY.over(Star.from_folder(spark, data_dir))


def regional_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, sales, profit, lead time and late rate by destination and segment.

    This compares customer value with service level. Returns and cancellations are excluded.
    """
    return views.REGIONAL_PERFORMANCE.over(Star.from_folder(spark, data_dir))


def bi_flat_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema as a denormalised table of order lines for tools that cannot join.

    Only lines that match all four dimensions and both calendar dates are included.
    """
    star = Star.from_folder(spark, data_dir)
    return marts.store_flat_export(Warehouse.fresh(spark, "export"), star)


def top_categories_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's five best-selling categories from the velocity view.

    Ties are included, so a month can have more than five rows.
    """
    return views.top_categories_per_month(Star.from_folder(spark, data_dir))


def top_regional_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty country and segment groups by sales from the regional view.

    These are the groups where poor delivery puts the most revenue at risk.
    """
    return views.top_regional_sales(Star.from_folder(spark, data_dir))


def monthly_executive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, customers, order value, top category and growth for the latest six months.

    This is the one-page summary for management. Returns are included and reduce revenue.
    """
    return executive.monthly_report(Star.from_folder(spark, data_dir))


def measure_view_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile four dashboard measures with the KPI views by month.

    This explains why a dashboard card and a view can report different values for the same metric.
    """
    return crosscheck.reconcile_measures_with_views(Star.from_folder(spark, data_dir))


def premium_mode_late_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late rate of First Class and Second Class by region.

    If a mode is late in every region, the cause is an unrealistic promised lead time.
    """
    star = Star.from_folder(spark, data_dir)
    return delivery.late_rate_by_region(star, [FIRST_CLASS, SECOND_CLASS])


def shipping_days_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of promised and actual shipping days for Second Class.

    The spread shows how far shipments exceed the promised lead time.
    """
    return modes.days_distribution(Star.from_folder(spark, data_dir), SECOND_CLASS)


def delivery_status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each delivery status for Second Class.

    The source status provides a cross-check on the late rate derived from shipping days.
    """
    return modes.status_share(Star.from_folder(spark, data_dir), SECOND_CLASS)


def mode_schedule_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise promised and actual shipping days for each shipping mode.

    A mode whose mean lead time exceeds its longest promised lead time is systematically late.
    """
    return modes.schedule_summary(Star.from_folder(spark, data_dir))


def fact_layout_month_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table in the warehouse's partition layout and query it for March 2017.

    Partition pruning replaces indexes: reading one month skips the files of all other months.
    """
    fact = read_table(spark, data_dir, FACT_TABLE)
    partitioned_fact = stages.import_fact(Warehouse.fresh(spark, "layout"), fact)
    return orders.daily_totals_by_destination(
        Star.from_tables({FACT_TABLE: partitioned_fact}), 2017, 3
    )
