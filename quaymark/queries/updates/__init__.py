"""Incremental and streaming table updates from the order feed and incoming exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quaymark.layers import silver
from quaymark.layers.dimensions import CUSTOMER
from quaymark.layers.star import Star
from quaymark.plans import marts, merge, stages
from quaymark.session import run_concurrently
from quaymark.sources.storage import create_workspace
from quaymark.sources.warehouse import MONTH_COLUMN, Warehouse, read_table
from quaymark.streaming.ingest import BronzeIngest, SilverUpsert
from quaymark.streaming.monitors import DailyLateRate, OrderTracker, QualityMonitor
from quaymark.streaming.replay import replay_exports, replay_feed

MERGED_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "shipping_mode",
    "order_date_key",
    "shipping_date_key",
    "net_sales",
    "order_quantity",
    "shipping_delay_days",
    "is_late_delivery",
    "is_return_or_cancellation",
    "order_status",
)


def fact_merge_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into a copy of the star schema and return each line with its merge action.

    Only changed month partitions are rewritten and keys are preserved, avoiding a full rebuild.
    """
    warehouse = Warehouse.fresh(spark, "merge")
    stages.import_star(warehouse, Star.from_folder(spark, data_dir))
    merge.merge_feed(warehouse, read_table(spark, data_dir, "order_feed"))
    lines = Star.from_warehouse(warehouse).lines(*MERGED_COLUMNS)
    lines_with_action = merge.with_merge_action(warehouse, lines)
    return lines_with_action.select("order_item_id", "merge_action", *MERGED_COLUMNS)


def customer_upsert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into a copy of the customer dimension.

    Changed attributes are overwritten under the same key (SCD Type 1), so facts need no update.
    """
    warehouse = Warehouse.fresh(spark, "customers")
    warehouse.write(CUSTOMER.table, read_table(spark, data_dir, CUSTOMER.table))
    return merge.upsert_customers(warehouse, read_table(spark, data_dir, "order_feed"))


def otif_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly on-time-in-full (OTIF) table, then refresh only months the feed affects.

    The ``restated`` flag marks published figures that may have changed.
    """
    warehouse = Warehouse.fresh(spark, "otif")
    star = Star.from_folder(spark, data_dir)
    feed = read_table(spark, data_dir, "order_feed")
    feed_lines, _ = run_concurrently(
        spark,
        lambda: warehouse.store("feed_lines", silver.get_latest_messages(feed)),
        lambda: marts.store_otif(warehouse, star),
    )
    restated_months = marts.refresh_otif(warehouse, star, feed_lines)
    monthly_otif = warehouse.read("otif_monthly")
    return monthly_otif.withColumn(
        "restated", col(MONTH_COLUMN).isin(restated_months)
    ).drop(MONTH_COLUMN)


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived exports as a file stream and return the bronze table.

    Each file is appended exactly once, tagged with its file name, even across job restarts.
    """
    job = BronzeIngest(spark, create_workspace(spark, "bronze-stream"))
    replay_exports(job, read_table(spark, data_dir, "export_records"))
    return job.result()


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed as a stream and return the latest valid version of each order line.

    A late-arriving older version never overwrites a newer one.
    """
    job = SilverUpsert(spark, create_workspace(spark, "silver-stream"))
    replay_feed(job, read_table(spark, data_dir, "order_feed"))
    return job.result()


def stream_daily_late_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed as a stream and summarise late shipment reports by day and shipping mode.

    Reveals a deteriorating mode well before the warehouse load. Duplicates are counted once.
    """
    job = DailyLateRate(spark, create_workspace(spark, "late-rate-stream"))
    replay_feed(job, read_table(spark, data_dir, "order_feed"))
    return job.result()


def stream_order_otif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed as a stream and return the OTIF state of each order.

    Open orders are those where an OTIF failure can still be prevented.
    """
    job = OrderTracker(spark, create_workspace(spark, "order-stream"))
    replay_feed(job, read_table(spark, data_dir, "order_feed"))
    return job.result()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed as a stream and return the daily data quality log.

    A spike in a count shows when the upstream change that caused it occurred.
    """
    job = QualityMonitor(spark, create_workspace(spark, "quality-stream"))
    replay_feed(job, read_table(spark, data_dir, "order_feed"))
    return job.result()
