"""Tests that sort parallelism scales with input size, even if the session sets too few partitions."""

from collections import Counter
from contextlib import contextmanager
from math import ceil
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from quaymark.layers import silver
from quaymark.layers.dimensions import CUSTOMER
from quaymark.operators.ranking import tune_shuffle_partitions
from quaymark.plans import rebuild, stages
from quaymark.queries.registry import QUERIES
from quaymark.sources import export_archive, schemas
from quaymark.sources.warehouse import Warehouse, read_table
from tests.support import (
    jobs_started,
    get_executed_plan,
    raw_row,
    write_csv,
    write_table,
)

INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
AQE_ENABLED_CONF = "spark.sql.adaptive.enabled"
COALESCE_ENABLED_CONF = "spark.sql.adaptive.coalescePartitions.enabled"


def write_lines(input_dir, line_count):
    """Write two versions of each synthetic line, many duplicates of one, and a null-ID row."""
    input_dir.mkdir(exist_ok=True)
    older = [raw_row(n, order_date="3/4/2017") for n in range(line_count)]
    latest = [raw_row(n, order_customer_id=str(n)) for n in range(line_count)]
    write_table(
        input_dir,
        "orders_raw",
        [*older, *latest, *older[:1] * line_count, raw_row(None)],
    )
    return str(input_dir)


def single_partition_session(spark, input_dir, sorts=1):
    """Create a session with one shuffle partition and `sortBytes` set to input size / `sorts`."""
    input_bytes = sum(file.stat().st_size for file in Path(input_dir).glob("*.parquet"))
    session = spark.newSession()
    session.conf.set("spark.quaymark.sortBytes", ceil(input_bytes / sorts))
    session.conf.set("spark.sql.shuffle.partitions", 1)
    session.conf.set("spark.sql.leafNodeDefaultParallelism", 1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    return session


@contextmanager
def expecting_a_wide_shuffle(spark, input_dir):
    """Yield a single-partition session and assert that some stage runs at least 16 tasks."""
    with jobs_started(spark) as jobs:
        yield single_partition_session(spark, input_dir, sorts=4)
    tracker = spark.sparkContext.statusTracker()
    stage_infos = (
        tracker.getStageInfo(n)
        for job in jobs
        for n in tracker.getJobInfo(job).stageIds
    )
    assert max(stage.numCompletedTasks for stage in stage_infos if stage) >= 16


def test_dedup_rows_per_task_stay_bounded_as_input_grows(spark, tmp_path):
    small_dir = write_lines(tmp_path / "small", 4000)
    large_dir = write_lines(tmp_path / "large", 16_000)
    session = single_partition_session(spark, small_dir)
    max_partition_rows = []
    for input_dir, line_count in ((small_dir, 4000), (large_dir, 16_000)):
        with jobs_started(spark) as jobs:
            latest_df = QUERIES["silver_dedup"](session, input_dir)
        _, pre_shuffle_plan = get_executed_plan(latest_df).split("- Exchange ")
        assert jobs == [] and "WindowGroupLimit" in pre_shuffle_plan
        rows = latest_df.select("order_customer_id", spark_partition_id()).collect()
        customer_ids, partition_ids = zip(*rows)
        assert sorted(map(int, customer_ids)) == list(range(line_count))
        max_partition_rows.append(max(Counter(partition_ids).values()))
    assert max_partition_rows[1] < 1.5 * max_partition_rows[0]


def test_session_config_is_unchanged_when_partitions_are_sufficient(spark, tmp_path):
    input_dir = write_lines(tmp_path, 100)
    for conf_key in ("spark.sql.shuffle.partitions", INITIAL_PARTITIONS_CONF):
        session = single_partition_session(spark, input_dir)
        session.conf.set(conf_key, 50)
        original_conf = session.conf.getAll
        QUERIES["silver_dedup"](session, input_dir)
        assert session.conf.getAll == original_conf


def test_unknown_input_size_leaves_initial_partitions_unset(spark):
    session = spark.newSession()
    raw_df = session.createDataFrame(
        spark.sparkContext.emptyRDD(), schemas.to_ddl(schemas.RAW_SCHEMA)
    )
    silver.get_latest_versions(raw_df)
    assert session.conf.get(INITIAL_PARTITIONS_CONF, None) is None


def test_size_estimate_counts_files_read_in_chunks_once(spark, tmp_path):
    input_dir = write_lines(tmp_path, 100)
    session = single_partition_session(spark, input_dir, sorts=4)
    tune_shuffle_partitions(QUERIES["silver_dedup"](session, input_dir))
    assert session.conf.get(INITIAL_PARTITIONS_CONF) == "16"


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("dim_customer_build", 1000),
        ("dim_date_build", 1461),
        ("dim_geography_build", 1),
        ("dim_product_build", 1),
        ("dim_shipping_mode_build", 1),
        ("dimension_conflicts", 0),
        ("gold_build", 1000),
        ("silver_build", 1000),
        ("silver_quarantine", 1),
        ("silver_reconciliation", 1),
        ("silver_remaining_labels", 2),
        ("silver_revenue_reconciliation", 1),
    ],
)
def test_build_from_bronze_scales_shuffle_partitions(spark, tmp_path, name, rows):
    input_dir = write_lines(tmp_path, 1000)
    with expecting_a_wide_shuffle(spark, input_dir) as session:
        assert len(QUERIES[name](session, input_dir).collect()) == rows


@pytest.mark.parametrize("switch", [AQE_ENABLED_CONF, COALESCE_ENABLED_CONF])
@pytest.mark.parametrize(("fixed", "tasks"), [(1, 16), (20, 20)])
def test_dedup_uses_enough_partitions_without_coalescing(
    spark, tmp_path, switch, fixed, tasks
):
    input_dir = write_lines(tmp_path, 1000)
    session = single_partition_session(spark, input_dir, sorts=4)
    session.conf.set(switch, False)
    session.conf.set(INITIAL_PARTITIONS_CONF, 50)
    session.conf.set("spark.sql.shuffle.partitions", fixed)
    latest_df = silver.get_latest_versions(read_table(session, input_dir, "orders_raw"))
    customer_ids, partition_ids = zip(
        *latest_df.select("order_customer_id", spark_partition_id()).collect()
    )
    assert sorted(map(int, customer_ids)) == list(range(1000))
    assert len(set(partition_ids)) == tasks


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("dim_date_build", 1461),
        ("dim_geography_build", 1),
        ("dim_product_build", 1),
        ("dim_shipping_mode_build", 1),
        ("dimension_conflicts", 0),
        ("silver_build", 1000),
        ("silver_quarantine", 1),
        ("silver_reconciliation", 1),
        ("silver_remaining_labels", 2),
        ("silver_revenue_reconciliation", 1),
    ],
)
def test_build_scales_shuffle_partitions_without_adaptive_coalescing(
    spark, tmp_path, name, rows
):
    input_dir = write_lines(tmp_path, 1000)
    with expecting_a_wide_shuffle(spark, input_dir) as session:
        session.conf.set(COALESCE_ENABLED_CONF, False)
        assert len(QUERIES[name](session, input_dir).collect()) == rows


@pytest.fixture
def stored_lines(spark, tmp_path, warehouse):
    raw_df = read_table(spark, write_lines(tmp_path, 1000), "orders_raw")
    return warehouse.store("orders_clean", silver.build_clean_lines(raw_df))


def test_dimension_build_from_silver_scales_shuffle_partitions(
    spark, warehouse, stored_lines
):
    with expecting_a_wide_shuffle(spark, warehouse.path("orders_clean")) as session:
        reopened = Warehouse(session, warehouse.root)
        assert (
            stages.build_dimension(
                reopened, reopened.read("orders_clean"), CUSTOMER
            ).count()
            == 1000
        )


def test_fact_build_from_silver_scales_shuffle_partitions(
    spark, warehouse, stored_lines
):
    with expecting_a_wide_shuffle(spark, warehouse.path("orders_clean")) as session:
        reopened = Warehouse(session, warehouse.root)
        stages.build_fact(reopened, reopened.read("orders_clean"))
    assert warehouse.read("fact_order_items").count() == 1000


def test_gold_validation_scales_shuffle_partitions(spark, warehouse, stored_lines):
    stages.build_dimensions(warehouse, stored_lines)
    stages.build_fact(warehouse, stored_lines)
    with expecting_a_wide_shuffle(spark, warehouse.path("orders_clean")) as session:
        reopened = Warehouse(session, warehouse.root)
        stages.validate_gold(reopened, reopened.read("orders_clean"))


def test_rebuild_resumed_in_new_session_scales_shuffle_partitions(
    spark, tmp_path, warehouse
):
    source = write_csv(tmp_path / "exports" / "lines.csv", map(raw_row, range(1000)))
    rebuild.run_stages(warehouse, source, until="bronze")
    with expecting_a_wide_shuffle(spark, warehouse.path("orders_raw")) as session:
        reopened = Warehouse(session, warehouse.root)
        assert rebuild.run_stages(reopened, source, resume=True, until="profile") == [
            "profile"
        ]


def test_archive_restore_scales_shuffle_partitions(spark, tmp_path):
    headers = [
        {
            "record_id": n,
            "file_name": f"{n}.csv",
            "record_no": 1,
            "record_bytes": b"a,b",
        }
        for n in range(100)
    ]
    write_table(tmp_path, "export_records", headers)
    with expecting_a_wide_shuffle(spark, tmp_path) as session:
        archive_df = read_table(session, str(tmp_path), "export_records")
        export_archive.restore_files(archive_df, str(tmp_path / "landing"))
    assert [file.read_text() for file in (tmp_path / "landing").rglob("part-*")] == [
        "a,b\n"
    ] * 100
