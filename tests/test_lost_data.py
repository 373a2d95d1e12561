"""Test that jobs produce the same results after losing shuffle output and cached blocks."""

import pytest

from quaymark.session import session_settings
from quaymark.sources import warehouse
from quaymark.streaming import tables
from tests.test_queries import check_query


@pytest.fixture
def lost_blocks(spark, monkeypatch):
    """Simulate executor loss before each write and record the number of cached blocks lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    lost_block_counts = []
    original_marked_writer = warehouse.marked_writer

    def count_cached_blocks():
        return (
            spark_env.blockManager().master().getStorageStatus()[0].rddBlocks().size()
        )

    def create_writer_after_executor_loss(df):
        count_before = count_cached_blocks()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in list(spark._jsc.getPersistentRDDs()):
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        lost_block_counts.append(count_before - count_cached_blocks())
        return original_marked_writer(df)

    for module in (warehouse, tables):
        monkeypatch.setattr(module, "marked_writer", create_writer_after_executor_loss)
    return lost_block_counts


@pytest.mark.parametrize(
    "name", ["bronze_load", "stream_bronze_ingest", "stream_order_otif"]
)
def test_job_recomputes_lost_cached_blocks(spark, sample_dir, lost_blocks, name):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "60000"}):
        check_query(spark, name, sample_dir)
    assert max(lost_blocks) > 0


def test_incremental_refresh_uses_files_instead_of_cached_blocks(
    spark, sample_dir, lost_blocks
):
    check_query(spark, "otif_incremental_refresh", sample_dir)
    assert set(lost_blocks) == {0}
