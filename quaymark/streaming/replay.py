"""Replay historical data through a streaming job to backfill it or to test checkpoint recovery.

The history is partitioned, unchanged, into file deliveries. The job processes all but the last,
stops, and resumes from its checkpoint to process the last one. No job depends on arrival order, so
the history is not sorted first.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, pmod, rand

from quaymark.sources import export_archive, storage
from quaymark.streaming.job import StreamJob

NUM_DELIVERIES = 3


def replay_feed(job: StreamJob, feed_df: DataFrame) -> None:
    """Replay every row of a stored feed, including duplicates, as Parquet files."""
    deliveries_df = feed_df.withColumn("delivery", floor(rand(seed=0) * NUM_DELIVERIES))
    deliveries_df.write.partitionBy("delivery").parquet(f"{job.folder}/history")
    _move_to_landing(job)


def replay_exports(job: StreamJob, archive_df: DataFrame) -> None:
    """Replay all archived exports as CSV files."""
    deliveries_df = archive_df.withColumn(
        "delivery", pmod(F.hash("file_name"), lit(NUM_DELIVERIES))
    )
    export_archive.restore_files(
        deliveries_df, f"{job.folder}/history", subfolders=["delivery"]
    )
    _move_to_landing(job)


def _move_to_landing(job: StreamJob) -> None:
    """Move the deliveries into the landing directory in two groups, running the job after each.

    Moving the files after they are written ensures that the job never sees a partial file.
    """
    spark = job.spark
    history_dir = f"{job.folder}/history"
    landing_dir = f"{job.folder}/landing"
    deliveries = [
        name
        for name in storage.list_dir(spark, history_dir)
        if name.startswith("delivery=")
    ]
    # Size each micro-batch to fit more than one average delivery, but not two.
    batch_bytes = int(1.5 * storage.get_dir_size(spark, history_dir) / NUM_DELIVERIES)
    storage.touch(spark, f"{landing_dir}/_opened")
    for group in (deliveries[:-1], deliveries[-1:]):
        for name in group:
            storage.move(spark, f"{history_dir}/{name}", f"{landing_dir}/{name}")
        job.start(landing_dir, batch_bytes=batch_bytes).awaitTermination()
