"""Streaming metrics from the feed: daily late rate, daily data quality and per-order state."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    date_from_unix_date,
    floor,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_seconds,
    when,
)

from quaymark.functions import alias_columns
from quaymark.layers import silver
from quaymark.layers.star import is_not_returned_or_cancelled
from quaymark.operators.reshape import explode_rows, union_by_name
from quaymark.quality.profile import row_checks
from quaymark.session import cached, run_concurrently
from quaymark.sources.schemas import columns_of_type
from quaymark.streaming.job import StreamJob
from quaymark.streaming.tables import UpsertTable, create_counter_table

SECONDS_PER_DAY = 86_400
MONITORED_CHECKS = (
    "null_order_id",
    "null_order_date",
    "null_shipping_date",
    "invalid_order_date_format",
    "non_numeric_sales",
    "non_numeric_quantity",
)
ORDER_COUNTERS = ("total_order_items", "unshipped_items", "late_items", "return_count")


def sent_date_utc() -> Column:
    """Return the UTC date on which a message was sent, regardless of the session time zone."""
    epoch_days = floor(unix_seconds("sent_at") / SECONDS_PER_DAY).cast("int")
    return date_from_unix_date(epoch_days).alias("sent_day")


def deduplicate_stream(messages: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a heavily
    duplicated message does not cause skew. In a stream, ``current_timestamp`` is the batch
    timestamp, which is stable across retries. There is no watermark because duplicates can arrive
    arbitrarily late; the state holds one small row per message.
    """
    is_new = F.min("batch_time") == F.max("batch_time")
    return (
        messages.withColumn("batch_time", current_timestamp())
        .groupBy(*messages.columns)
        .agg(is_new.alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


class DailyLateRate(StreamJob):
    """Count total and late shipment messages by sent date and shipping mode, ignoring duplicates."""

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        keys = {"sent_day": "date", "shipping_mode": "string"}
        counters = ["messages", "late_messages"]
        self.days = create_counter_table(
            spark, f"{job_dir}/daily_late_rate", keys, counters
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        shipments = (
            silver.standardise(stream_df, keep=["feed_id", "sent_at"])
            .filter(isnotnull("shipping_date") & is_not_returned_or_cancelled())
            .select("feed_id", sent_date_utc(), "shipping_mode", "is_late_delivery")
        )
        counter_cols = alias_columns(
            messages=lit(1), late_messages=col("is_late_delivery").cast("int")
        )
        return deduplicate_stream(shipments).select(
            "sent_day", "shipping_mode", *counter_cols
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.days.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        daily_counts = self.days.read()
        return daily_counts.withColumn(
            "late_rate", daily_counts.late_messages / daily_counts.messages
        )


class QualityMonitor(StreamJob):
    """Run the main raw data quality checks on every feed row and count failures by sent date."""

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        keys = {"sent_day": "date"}
        counters = ["total_rows", "repeated_rows", *MONITORED_CHECKS]
        self.days = create_counter_table(
            spark, f"{job_dir}/daily_quality_log", keys, counters
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Emit counter deltas. Duplicates are counted as +1 per row and -1 per distinct message."""
        failure_flags = {
            check.name: when(check.finding, 1).otherwise(0)
            for check in row_checks()
            if check.name in MONITORED_CHECKS
        }
        counter_cols = alias_columns(
            total_rows=lit(1), repeated_rows=lit(1), **failure_flags
        )
        distinct_messages = deduplicate_stream(
            stream_df.select("feed_id", sent_date_utc())
        )
        return union_by_name(
            stream_df.select(sent_date_utc(), *counter_cols),
            distinct_messages.select("sent_day", lit(-1).alias("repeated_rows")),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.days.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.days.read()


class OrderTracker(StreamJob):
    """Track each order's on-time-in-full (OTIF) state as its lines are created, shipped and corrected.

    Each order has four counters that are updated incrementally. A newer version of a line adds its
    contribution and retracts that of the previous version, so no batch has to re-aggregate all the
    lines of an order.
    """

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        line_schema = columns_of_type(
            "bigint", "order_item_id", "feed_id", "order_id", *ORDER_COUNTERS
        )
        order_keys = columns_of_type("bigint", "order_id")
        self.lines = UpsertTable(
            spark,
            f"{job_dir}/lines",
            line_schema,
            ["order_item_id"],
            silver.newest_per_line,
        )
        self.orders = create_counter_table(
            spark, f"{job_dir}/orders", order_keys, ORDER_COUNTERS
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        counter_conditions = {
            "total_order_items": lit(True),
            "unshipped_items": isnull("shipping_date"),
            "late_items": col("is_late_delivery"),
            "return_count": col("is_return_or_cancellation"),
        }
        counter_cols = (
            counter_conditions[name].cast("bigint").alias(name)
            for name in ORDER_COUNTERS
        )
        versions = silver.standardise(
            stream_df.filter(silver.has_id()), keep=["feed_id"]
        )
        return versions.select("order_item_id", "feed_id", "order_id", *counter_cols)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(silver.newest_per_line(batch_df)) as updates_df:
            if updates_df.count() == 0:
                return
            run_concurrently(
                self.spark,
                lambda: self.orders.upsert(
                    self._corrections(updates_df, batch_id), batch_id
                ),
                lambda: self.lines.upsert(updates_df, batch_id),
            )

    def result(self) -> DataFrame:
        orders = self.orders.read()
        has_failed = (orders.late_items > 0) | (orders.return_count > 0)
        state = when(has_failed, "failed").when(orders.unshipped_items > 0, "open")
        non_empty_orders = orders.filter(orders.total_order_items > 0)
        return non_empty_orders.withColumn("otif_state", state.otherwise("otif"))

    def _corrections(self, updates_df: DataFrame, batch_id: int) -> DataFrame:
        """Return order counter deltas that add new line versions and retract superseded ones."""
        existing_df = self.lines.rows_before(batch_id, updates_df)
        new_df = updates_df.select("order_item_id", struct("*").alias("new"))
        old_df = existing_df.select("order_item_id", struct("*").alias("old"))
        is_newer = isnull("old") | (col("new.feed_id") > col("old.feed_id"))
        changelog = explode_rows(
            new_df.join(old_df, "order_item_id", "left").filter(is_newer),
            [{"line": "new", "sign": lit(1)}, {"line": "old", "sign": lit(-1)}],
        )
        delta_cols = (
            (changelog.sign * changelog.line[name]).alias(name)
            for name in ORDER_COUNTERS
        )
        return changelog.filter(isnotnull("line.order_id")).select(
            "line.order_id", *delta_cols
        )
