"""Test that multi-stage operators return the same result after shuffle output is lost."""

import pytest

from quaymark.llm import queries
from tests.support import assert_same_rows, get_executed_plan, collect_rows


@pytest.mark.parametrize(
    "query",
    [queries.near_duplicate_groups, queries.repeated_passages, queries.packed_pieces],
)
def test_recomputes_result_from_shared_storage_after_shuffle_loss(
    spark, sample_dir, query
):
    result_df = query(spark, sample_dir)
    expected = collect_rows(result_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(collect_rows(result_df), expected)
    assert "ExistingRDD" not in get_executed_plan(
        result_df
    ) and "InMemoryTableScan" not in get_executed_plan(result_df)
