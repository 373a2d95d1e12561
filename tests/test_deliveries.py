"""Test incremental ingestion of synthetic export files into a warehouse."""

import pytest

from quaymark.errors import DataCheckError, IncompleteTableError
from quaymark.layers.star import FACT_TABLE, Star
from quaymark.plans import rebuild, stages
from quaymark.plans.deliveries import ingest_new_files
from quaymark.sources import storage
from quaymark.sources.warehouse import MONTH_COLUMN
from tests.support import list_data_files, raw_row, write_csv

FIRST_DELIVERY = [
    raw_row(1, order_date="1/5/2017", product_name="Old", order_item_product_price="1"),
    raw_row(2, order_date="2/5/2017"),
    raw_row(3, order_date="3/5/2017"),
    raw_row(None),
]
SECOND_DELIVERY = [
    raw_row(1, order_date="1/1/2019", product_name="New", order_item_product_price="2"),
    raw_row(2, order_date="2/1/2017"),
    raw_row(3, order_date="3/6/2017", shipping_date=None),
    raw_row(None),
]


def test_retry_after_interrupted_ingestion_is_idempotent(
    tmp_path, warehouse, monkeypatch
):
    source_dir = write_csv(tmp_path / "exports" / "first.csv", FIRST_DELIVERY)
    rebuild.run_stages(warehouse, source_dir)
    february_files = list_data_files(
        f"{warehouse.path(FACT_TABLE)}/{MONTH_COLUMN}=201702"
    )
    write_csv(tmp_path / "exports" / "second [50%].csv", SECOND_DELIVERY)
    (tmp_path / "exports" / "third.csv").write_text("header\ntoo,few\n")

    def raise_connection_error(*_):
        raise ConnectionError("gone")

    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(stages, "log_profile", raise_connection_error)
        ingest_new_files(warehouse, source_dir)
    assert ingest_new_files(warehouse, source_dir) == []

    lines_df = Star.from_warehouse(warehouse).lines("product_name", "year")
    actual = sorted(
        lines_df.select("order_item_id", "order_date_key", "product_name").collect()
    )
    assert actual == [(1, 20190101, "New"), (2, 20170205, "New")]
    assert february_files and february_files <= list_data_files(
        warehouse.path(FACT_TABLE)
    )
    tables = (
        "orders_raw",
        "orders_rejected",
        "orders_excluded_no_id",
        "orders_excluded_no_dates",
    )
    assert [row.row_count for row in warehouse.row_counts(*tables).collect()] == [
        8,
        1,
        2,
        1,
    ]

    with pytest.raises(DataCheckError, match="another file named first.csv"):
        ingest_new_files(
            warehouse, write_csv(tmp_path / "later" / "first.csv", FIRST_DELIVERY[:1])
        )


def test_multiline_records_do_not_create_one_file_per_shuffle_partition(
    tmp_path, warehouse
):
    for n in range(30):
        rows = [raw_row(n, product_description="two\nlines")]
        source_dir = write_csv(tmp_path / "exports" / f"{n}.csv", rows)
    stages.load_bronze(warehouse, source_dir)
    bronze_df = warehouse.read("orders_raw").select(
        "product_description", "_metadata.file_name"
    )
    descriptions, files = zip(*bronze_df.collect())
    assert descriptions == ("two\nlines",) * 30
    assert len(set(files)) == 1


def test_ingestion_requires_completed_rebuild(tmp_path, warehouse):
    with pytest.raises(IncompleteTableError):
        ingest_new_files(
            warehouse, write_csv(tmp_path / "exports" / "first.csv", FIRST_DELIVERY)
        )


def test_recover_commits_staged_files_after_interrupted_replace(
    spark, warehouse, monkeypatch
):
    table = "line_versions"
    original_move = storage.move
    move_targets = []

    def create_versions_df(feed_id):
        ids_df = spark.range(40, numPartitions=4)
        return ids_df.selectExpr("id AS order_item_id", f"{feed_id}L AS feed_id")

    def fail_on_second_move(spark, source, target):
        if target.startswith(warehouse.path(table)):
            move_targets.append(target)
            if len(move_targets) == 2:
                raise ConnectionError("gone")
        original_move(spark, source, target)

    warehouse.write(table, create_versions_df(1))
    monkeypatch.setattr(storage, "move", fail_on_second_move)
    with pytest.raises(ConnectionError):
        warehouse.replace(table, create_versions_df(2))
    assert not warehouse.has(table)

    warehouse.recover(table)
    assert sorted(warehouse.read(table).collect()) == [(n, 2) for n in range(40)]
    assert len(set(move_targets)) == 3
    warehouse.replace(table, warehouse.read(table).limit(0))
    assert warehouse.read(table).isEmpty()
