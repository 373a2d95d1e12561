"""Test the scans and shuffles in report query plans, which determine performance at scale."""

import re
from types import SimpleNamespace
from unittest.mock import patch

import pytest

from quaymark.layers import silver
from quaymark.layers import star as star_module
from quaymark.measures import catalog
from quaymark.plans import publish, stages
from quaymark.queries.registry import QUERIES
from quaymark.reports.views import FLAT_EXPORT, REGIONAL_PERFORMANCE
from quaymark.session import session_settings
from quaymark.sources import storage
from quaymark.sources.warehouse import read_table
from tests.support import (
    make_fact_row,
    jobs_started,
    get_executed_plan,
    raw_row,
    create_star_schema,
    write_table,
)


def get_fact_scans(spark, query_name, data_dir):
    """Return the description of each fact table scan in a query's plan."""
    execution = QUERIES[query_name](spark, data_dir)._jdf.queryExecution()
    plan = spark._jvm.PythonSQLUtils.explainString(execution, "formatted")
    return [
        node
        for node in plan.split("\n\n")
        if re.search("Location: .*fact_order_items", node)
    ]


def test_view_prunes_columns_and_pushes_down_filters(spark, sample_dir):
    (scan,) = get_fact_scans(spark, "delivery_performance", sample_dir)
    assert set(re.findall(r"(\w+):", scan.partition("ReadSchema: struct")[2])) == {
        "geography_key",
        "shipping_mode_key",
        "order_date_key",
        "shipping_delay_days",
        "is_late_delivery",
        "is_return_or_cancellation",
    }
    pushed_filters = re.search("PushedFilters: .*", scan)[0]
    assert (
        "is_return_or_cancellation,true" in pushed_filters
        and "order_date_key,20150101" in pushed_filters
    )


@pytest.mark.parametrize(
    ("name", "first_key"),
    [("order_drill_through", 20170100), ("change_impact_review", 20180402)],
)
def test_date_filter_is_pushed_down(spark, sample_dir, name, first_key):
    (scan,) = get_fact_scans(spark, name, sample_dir)
    assert f"GreaterThanOrEqual(order_date_key,{first_key})" in scan


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("silver_typed_values", 0),
        ("shipped_before_ordered", 0),
        ("silver_dedup", 1),
        ("delivery_performance", 1),
        ("shipping_cost_efficiency", 1),
        ("order_fulfilment_outcomes", 1),
        ("otif_monthly", 2),
        ("product_velocity", 2),
        ("regional_performance", 2),
        ("sales_by_country", 2),
    ],
)
def test_number_of_shuffles(spark, sample_dir, name, shuffles):
    assert (
        get_executed_plan(QUERIES[name](spark, sample_dir)).count("- Exchange ")
        == shuffles
    )


def test_deduplication_is_lazy_and_shuffles_once_for_large_tables(
    spark, sample_dir, nothing_is_small
):
    with jobs_started(spark) as jobs:
        plan = get_executed_plan(QUERIES["silver_dedup"](spark, sample_dir))
    assert jobs == [] and plan.count("- Exchange ") == 1


def test_deduplication_parallelizes_sort_of_large_split(spark, tmp_path):
    stale_rows = [raw_row(f"0{n}", order_date="3/4/2017") for n in range(1000)]
    hot_key_rows = [raw_row(7)] * 1000
    write_table(
        tmp_path,
        "orders_raw",
        [*stale_rows, *map(raw_row, range(1000)), *hot_key_rows, raw_row(None)],
    )
    sort_bytes = (tmp_path / "orders_raw.parquet").stat().st_size // 4 + 1
    with session_settings(spark, {"spark.quaymark.sortBytes": str(sort_bytes)}):
        latest_versions = silver.get_latest_versions(
            read_table(spark, str(tmp_path), "orders_raw")
        )
    _, before_shuffle = get_executed_plan(latest_versions).split("- Exchange ")
    assert "WindowGroupLimit" in before_shuffle

    with jobs_started(spark) as jobs:
        ids = [row.order_item_id for row in latest_versions.collect()]
    assert sorted(ids) == sorted(map(str, range(1000)))
    tracker = spark.sparkContext.statusTracker()
    (sort_stage_id,) = tracker.getJobInfo(min(jobs)).stageIds
    assert tracker.getStageInfo(sort_stage_id).numTasks == 4


def test_all_measures_use_four_scans_and_detect_hot_keys_once(
    spark, sample_dir, nothing_is_small
):
    with (
        patch.object(
            star_module, "hot_keys", wraps=star_module.hot_keys
        ) as hot_keys_spy,
        patch.object(catalog, "checkpoint", wraps=catalog.checkpoint) as checkpoint_spy,
    ):
        scans = get_fact_scans(spark, "measures_on_demand", sample_dir)
    assert len(scans) + checkpoint_spy.call_count == 4
    assert hot_keys_spy.call_count == 1


def test_published_views_use_skew_join_for_hot_customer_key(
    spark, warehouse, nothing_is_small
):
    keys = range(30_000)
    lines = [
        make_fact_row(
            n, customer_key=n if n % 3 else 0, shipping_mode_key=n, geography_key=n
        )
        for n in keys
    ]
    entities = ("customer", "shipping_mode", "geography")
    dimensions = {
        entity: [{f"{entity}_key": key} for key in keys] for entity in entities
    }
    stages.import_star(warehouse, create_star_schema(spark, lines, **dimensions))
    publish.publish_warehouse(warehouse, "skewed")
    skew_join_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, skew_join_conf):
        for view, expected_count in (
            (FLAT_EXPORT, len(keys)),
            (REGIONAL_PERFORMANCE, 1),
        ):
            result = spark.table(f"skewed.{view.name}")
            assert len(result.collect()) == expected_count
            assert re.search(
                r"SortMergeJoin\(skew=true\) \[customer_key", get_executed_plan(result)
            )


def make_fake_cluster_session(shared_dir):
    """Return a SparkSession stub that appears to run on a YARN cluster."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: shared_dir)
    settings = {storage.SHARED_DIR_CONF: shared_dir}
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_cluster_workspace_requires_shared_dir():
    workspace = storage.create_workspace(
        make_fake_cluster_session("hdfs:///shared/"), "job"
    )
    assert workspace.startswith("hdfs:///shared/quaymark/job-")
    with pytest.raises(ValueError, match=storage.SHARED_DIR_CONF):
        storage.create_workspace(make_fake_cluster_session(None), "job")
