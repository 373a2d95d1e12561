"""Tests for rebuilding, resuming, validating and publishing a warehouse."""

import re
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from quaymark.errors import DataCheckError, IncompleteTableError
from quaymark.functions.dates import Calendar
from quaymark.layers import silver
from quaymark.layers.star import FACT_TABLE, STAR_TABLES, Star
from quaymark.measures.catalog import evaluate_measures
from quaymark.measures.selection import Selection
from quaymark.plans import publish, rebuild, stages
from quaymark.quality import cleaning
from quaymark.queries import kpis
from quaymark.reports import orders, views
from quaymark.sources import schemas
from quaymark.sources.warehouse import MONTH_COLUMN, read_table
from tests.support import (
    assert_same_rows,
    make_fact_row,
    list_data_files,
    create_df,
    get_executed_plan,
    raw_row,
    collect_rows,
    create_star_schema,
    write_csv,
)

ROWS = [
    raw_row(1),
    raw_row(1),
    raw_row(2, order_id="2", days_for_shipping_real="9"),
    raw_row(3, order_id="3", order_date="12/31/2014", shipping_date="1/2/2019"),
    raw_row(4, shipping_date=None),
    raw_row(None),
]
OTIF_ROWS = [(2014, 12, 1, 1, Decimal(100)), (2017, 3, 2, 1, Decimal(50))]


@pytest.fixture
def source(tmp_path):
    return write_csv(tmp_path / "source" / "orders.csv", ROWS)


def row_counts(counts_df):
    return {row.table_name: row.row_count for row in counts_df.collect()}


def test_second_rebuild_overwrites_data_behind_existing_views(spark, source, warehouse):
    counts = row_counts(
        rebuild.rebuild_warehouse(spark, source, warehouse.root, database="rebuilt")
    )
    assert counts == dict.fromkeys(rebuild.ROW_COUNT_TABLES, 1) | {
        "orders_raw": 6,
        "data_profiling_log": 23,
        "orders_dedup": 4,
        "orders_clean": 3,
        "fact_order_items": 3,
        "dim_date": 6 * 365 + 1,
    }
    assert sorted(spark.table("rebuilt.vw_otif").collect()) == OTIF_ROWS
    checks = warehouse.read("data_profiling_log").collect()
    assert all(check.checked_on and check.notes for check in checks)

    write_csv(Path(source) / "orders.csv", [raw_row(7, order_date="1/1/2016")])
    assert rebuild.run_stages(warehouse, source) == list(rebuild.STAGES)
    assert spark.table("rebuilt.vw_otif").collect() == [(2016, 1, 1, 1, Decimal(100))]
    assert row_counts(warehouse.row_counts("orders_raw", "dim_date")) == {
        "orders_raw": 1,
        "dim_date": 1461,
    }


def test_rebuild_resumes_to_same_result_after_each_stage_fails(
    source, warehouse, monkeypatch
):
    """Each stage fails once, after writing its tables but before being marked complete."""
    calls = []

    def fail_once(name, stage_func):
        def wrapper(*args):
            stage_func(*args)
            calls.append(name)
            if calls.count(name) == 1:
                raise ConnectionError(name)

        return wrapper

    func_names = ("load_bronze", "build_silver", "build_fact", "validate_gold")
    for name in func_names:
        monkeypatch.setattr(stages, name, fail_once(name, getattr(stages, name)))
    for name in func_names:
        with pytest.raises(ConnectionError, match=name):
            rebuild.run_stages(warehouse, source, resume=True)
    completed_files = list_data_files(warehouse.root) - list_data_files(
        warehouse.path("validation")
    )

    assert rebuild.run_stages(warehouse, source, resume=True) == ["validation"]
    assert rebuild.run_stages(warehouse, source, resume=True) == []
    assert calls == [name for name in func_names for _ in range(2)]
    assert completed_files <= list_data_files(warehouse.root)
    assert (
        sorted(views.OTIF.over(Star.from_warehouse(warehouse)).collect()) == OTIF_ROWS
    )


def test_resume_rejects_changed_source_files(tmp_path, source, warehouse):
    rebuild.run_stages(warehouse, source, until="bronze")
    other_source = write_csv(tmp_path / "elsewhere" / "orders.csv", ROWS)
    write_csv(Path(source) / "more.csv", ROWS)
    for changed_source in (other_source, source):
        with pytest.raises(DataCheckError, match="began with other files"):
            rebuild.run_stages(warehouse, changed_source, resume=True)


def test_reading_table_after_failed_write_raises(spark, warehouse):
    warehouse.write("validation", spark.range(10))
    with pytest.raises(Exception, match="lost"):
        warehouse.write(
            "validation", spark.range(10).filter(raise_error("lost").isNull())
        )
    with pytest.raises(IncompleteTableError):
        warehouse.read("validation")
    with pytest.raises(IncompleteTableError):
        read_table(spark, warehouse.folder("gold"), "validation")


def test_bronze_load_fails_on_missing_records(source, warehouse):
    with pytest.raises(DataCheckError, match="6 loaded and 0 rejected of 7"):
        stages.load_bronze(warehouse, source, expected_records=7)
    assert stages.preview_table(warehouse).count() == 5


def test_silver_reconciles_row_counts_and_fails_on_mismatch(spark, warehouse):
    raw_df = create_df(spark, schemas.RAW_SCHEMA, ROWS)
    stages.build_silver(warehouse, raw_df)
    assert collect_rows(warehouse.read("reconciliation")) == collect_rows(
        cleaning.reconcile_row_counts(raw_df)
    )
    assert ("shipping_mode", "Standard Class", 3) in warehouse.read(
        "clean_labels"
    ).collect()

    with pytest.raises(DataCheckError, match="does not account for bronze"):
        stages.reconcile_silver(
            warehouse, create_df(spark, schemas.RAW_SCHEMA, [*ROWS, raw_row(9)])
        )


def test_gold_validation_fails_on_revenue_mismatch_missing_date_and_invalid_keys(
    spark, warehouse
):
    lines_df = warehouse.store(
        "orders_clean",
        silver.build_clean_lines(create_df(spark, schemas.RAW_SCHEMA, ROWS)),
    )
    stages.build_gold(warehouse, lines_df)

    with pytest.raises(DataCheckError, match="does not match silver"):
        stages.validate_gold(
            warehouse, lines_df.withColumn("net_sales", lines_df.net_sales + 1)
        )
    warehouse.write(
        "dim_date", Calendar(2014, 2019).days(spark).filter("date_key <> 20160229")
    )
    with pytest.raises(DataCheckError, match="2190 of 2191 days"):
        stages.validate_gold(warehouse, lines_df)
    duplicate_rows = [{"customer_key": 1, "customer_id": 1}] * 2
    warehouse.write(
        "dim_customer", create_df(spark, schemas.DIM_CUSTOMER_SCHEMA, duplicate_rows)
    )
    with pytest.raises(
        DataCheckError, match=r"primary_key: 1.*unique: 1.*foreign_key: 3"
    ):
        stages.validate_gold(warehouse, lines_df)


def test_published_views_match_reports(spark, warehouse, awkward_dir, awkward_star):
    publish.publish_folder(warehouse, awkward_dir, "shared")
    published = {
        table.tableName for table in spark.sql("SHOW TABLES IN shared").collect()
    }
    assert published == {*STAR_TABLES, *(view.name for view in views.VIEWS)}
    for view in views.VIEWS:
        published_rows = collect_rows(spark.table(f"shared.{view.name}"))
        assert_same_rows(published_rows, collect_rows(view.over(awkward_star)))
    assert spark.table("shared.dim_date").collect() == Calendar().days(spark).collect()
    assert not list_data_files(warehouse.root)


def test_trial_publish_logs_previews_without_affecting_main_database(
    spark, sample_dir, caplog
):
    database_existed = spark.catalog.databaseExists(publish.DATABASE)
    with caplog.at_level("INFO", publish.log.name):
        kpis.kpi_views_publish(spark, sample_dir)
    previews = {
        message.split()[0]: message.splitlines()[1:] for message in caplog.messages
    }
    assert set(previews) == {view.name for view in views.VIEWS if view.listed_by}
    assert all(len(rows) == publish.PREVIEW_ROWS for rows in previews.values())
    assert previews["vw_otif"][0].startswith("Row(year=2015, month_num=1,")
    assert spark.catalog.databaseExists(publish.DATABASE) == database_existed
    assert (
        sample_dir
        in spark.table(f"{publish.TRIAL_DATABASE}.{FACT_TABLE}").inputFiles()[0]
    )


def test_publish_rejects_invalid_database_name(warehouse, awkward_dir):
    with pytest.raises(ValueError, match="plain database name"):
        publish.publish_folder(warehouse, awkward_dir, "gold; SELECT 1")


def test_publish_rejects_incomplete_star_schema(warehouse):
    with pytest.raises(IncompleteTableError):
        publish.publish_warehouse(warehouse)


def test_month_filter_prunes_other_partitions(spark, warehouse):
    date_keys = [20170228, 20170301, 20170331, 20170401]
    fact_rows = [
        make_fact_row(n, order_date_key=date_key)
        for n, date_key in enumerate(date_keys)
    ]
    stages.import_star(warehouse, create_star_schema(spark, fact_rows))
    for path in list_data_files(warehouse.path(FACT_TABLE)):
        if "201703" not in path.parent.name:
            path.write_bytes(b"unreadable on purpose")

    star = Star.from_warehouse(warehouse)
    march_df = orders.daily_totals_by_destination(star, 2017, 3)
    assert sorted(row.order_date_key for row in march_df.collect()) == date_keys[1:3]
    assert len(star.ordered_in([201703]).fact.collect()) == 2
    march_selection = Selection(filters={"year": [2017], "month_num": [3]})
    assert evaluate_measures(
        star, ["total_order_items"], march_selection
    ).collect() == [(2,)]


def test_monthly_views_scan_only_requested_partition(spark, warehouse):
    date_keys = [20160301, 20170228, 20170301, 20170331, 20170401]
    fact_rows = [
        make_fact_row(n, order_date_key=date_key)
        for n, date_key in enumerate(date_keys)
    ]
    stages.import_star(warehouse, create_star_schema(spark, fact_rows))
    publish.publish_warehouse(warehouse, "monthly")
    # Spark infers a view's schema from the first file, so that file must stay readable.
    for path in sorted(list_data_files(warehouse.path(FACT_TABLE)))[1:]:
        if "201703" not in path.parent.name:
            path.write_bytes(b"unreadable on purpose")

    march_df = publish.read_monthly_views(spark, 2017, 3, "monthly")
    assert [row.volume for row in march_df.collect()] == [2] * 4
    assert (
        len(
            re.findall(
                rf"PartitionFilters: \[[^\]]*{MONTH_COLUMN}",
                get_executed_plan(march_df),
            )
        )
        >= 4
    )
    assert publish.read_monthly_views(spark, 2017, 10, "monthly").collect() == []
