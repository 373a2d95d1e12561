"""Streaming ingestion into the bronze and silver layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from quaymark.layers import silver
from quaymark.session import run_concurrently
from quaymark.sources import csv_export
from quaymark.sources.schemas import (
    CLEAN_FEED_SCHEMA,
    VIOLATION_SCHEMA,
    RAW_SCHEMA,
    REJECTED_SCHEMA,
)
from quaymark.streaming.job import StreamJob
from quaymark.streaming.tables import AppendTable, UpsertTable


class BronzeIngest(StreamJob):
    """Append each incoming CSV file to bronze exactly once, tagging its rows with the file name."""

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        self.rows = AppendTable(
            spark, f"{job_dir}/orders_raw", {"file_name": "string", **RAW_SCHEMA}
        )
        self.rejected = AppendTable(
            spark, f"{job_dir}/orders_rejected", REJECTED_SCHEMA
        )

    def read(self, reader: DataStreamReader, landing_dir: str) -> DataFrame:
        return csv_export.read_lines(reader, landing_dir)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with csv_export.data_records(batch_df) as (records, _):
            self.rejected.write(csv_export.get_rejected_records(records), batch_id)
            self.rows.write(csv_export.parse_valid_records(records), batch_id)

    def result(self) -> DataFrame:
        return self.rows.read()


class SilverUpsert(StreamJob):
    """Upsert the latest valid version of each order line in the feed.

    Versions are ordered by ``feed_id`` rather than arrival time, so messages can arrive
    arbitrarily late.
    """

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        self.lines = UpsertTable(
            spark,
            f"{job_dir}/orders_clean",
            CLEAN_FEED_SCHEMA,
            ["order_item_id"],
            silver.newest_per_line,
        )
        excluded_schema = {**CLEAN_FEED_SCHEMA, **VIOLATION_SCHEMA}
        self.excluded = UpsertTable(
            spark,
            f"{job_dir}/feed_excluded",
            excluded_schema,
            ["feed_id"],
            silver.without_repeats,
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self.lines.upsert(silver.get_valid_messages(batch_df), batch_id),
            lambda: self.excluded.upsert(
                silver.get_invalid_messages(batch_df), batch_id
            ),
        )

    def result(self) -> DataFrame:
        return self.lines.read()
