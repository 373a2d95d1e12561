"""Base class for streaming jobs: job directory, source and query startup."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from quaymark.session import session_settings
from quaymark.sources import schemas

# Keep state in RocksDB instead of on the executor heap, unless the session is configured otherwise.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in ``job_dir`` and resumes from there."""

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        self.spark, self.folder = spark, job_dir

    def read(self, reader: DataStreamReader, landing_dir: str) -> DataFrame:
        """Return the source stream. Defaults to Parquet files of feed messages."""
        return reader.schema(schemas.to_ddl(schemas.FEED_SCHEMA)).parquet(
            landing_dir, recursiveFileLookup=True
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of prepared rows. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(
        self,
        landing_dir: str,
        interval: str | None = None,
        batch_bytes: int | None = None,
    ) -> StreamingQuery:
        """Stream the files under ``landing_dir``, reading at most ``batch_bytes`` per micro-batch.

        With a trigger ``interval`` such as ``"1 minute"``, the query keeps running. Without one, it
        processes the available data and stops.
        """
        reader = self.spark.readStream
        if batch_bytes:
            reader = reader.option("maxBytesPerTrigger", batch_bytes)
        writer = (
            self.prepare(self.read(reader, landing_dir))
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .foreachBatch(self.write_batch)
        )
        with session_settings(self.spark, STATE_STORE_CONF):
            return writer.start()
