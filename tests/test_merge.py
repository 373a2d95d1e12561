"""Test merging a synthetic feed into a stored star schema."""

import shutil

import pytest

from quaymark.errors import IncompleteTableError
from quaymark.layers import silver
from quaymark.layers.star import FACT_TABLE, STAR_TABLES, Star
from quaymark.plans import marts, merge, stages
from quaymark.quality import integrity
from quaymark.reports.views import OTIF
from quaymark.sources import schemas
from quaymark.sources.warehouse import MONTH_COLUMN, Warehouse
from tests.support import (
    assert_same_rows,
    make_fact_row,
    list_data_files,
    create_df,
    raw_row,
    collect_rows,
    create_star_schema,
)

LINES = [
    make_fact_row(1, order_date_key=20170105),
    make_fact_row(2, order_date_key=20170205, product_key=50),
    make_fact_row(3, order_date_key=20170305),
    make_fact_row(4, order_date_key=20170305),
]
CUSTOMERS = [
    {"customer_key": 1, "customer_id": 1, "customer_city": "Old"},
    {"customer_key": 7},
]
MESSAGES = [
    raw_row(1, feed_id=2, order_date="3/1/2017", days_for_shipping_real="9"),
    raw_row(1, feed_id=1, order_date="4/1/2017"),
    raw_row(3, feed_id=3, shipping_date=None, customer_city="New"),
    raw_row(
        5, feed_id=4, order_date="1/1/2019", order_customer_id="2", product_card_id="2"
    ),
] * 2


@pytest.fixture
def star(spark):
    return create_star_schema(spark, LINES, customer=CUSTOMERS)


@pytest.fixture
def feed(spark):
    return create_df(spark, schemas.FEED_SCHEMA, MESSAGES)


def collect_star_tables(warehouse):
    return {
        name: sorted(warehouse.read(name).collect(), key=repr) for name in STAR_TABLES
    }


def collect_order_date_keys(warehouse):
    return sorted(
        warehouse.read(FACT_TABLE).select("order_item_id", "order_date_key").collect()
    )


def test_merge_is_incremental_and_idempotent(warehouse, star, feed):
    stages.import_star(warehouse, star)
    before = collect_star_tables(warehouse)
    february_files = list_data_files(
        f"{warehouse.path(FACT_TABLE)}/{MONTH_COLUMN}=201702"
    )

    assert merge.merge_feed(warehouse, feed) == [201701, 201703, 201901]
    merged = collect_star_tables(warehouse)
    expected_date_keys = [20170301, 20170205, 20170305, 20170305, 20190101]
    assert collect_order_date_keys(warehouse) == list(enumerate(expected_date_keys, 1))
    assert february_files and february_files <= list_data_files(
        warehouse.path(FACT_TABLE)
    )
    assert all(
        set(before[name]) <= set(merged[name])
        for name in STAR_TABLES
        if name != FACT_TABLE
    )
    assert [row.feed_id for row in warehouse.read("feed_excluded").collect()] == [3]

    # Product key 50 is orphaned. A new product must not reuse it, or the orphaned line would match.
    assert all(row.product_key > 50 for row in merged["dim_product"] if row.product_id)
    violations = integrity.count_constraint_violations(Star.from_warehouse(warehouse))
    assert violations.filter("violations > 0").collect() == [
        (FACT_TABLE, "product_key", "foreign_key", 1)
    ]

    merge.merge_feed(warehouse, feed)
    assert collect_star_tables(warehouse) == merged


def test_stale_message_in_later_feed_is_ignored(spark, warehouse, star):
    stages.import_star(warehouse, star)

    def merge_and_collect(feed_id):
        message = raw_row(
            1, feed_id=feed_id, order_id=str(feed_id), customer_city=str(feed_id)
        )
        feed = create_df(spark, schemas.FEED_SCHEMA, [message])
        merge.merge_feed(warehouse, feed)
        merge.upsert_customers(warehouse, feed)
        lines = Star.from_warehouse(warehouse).lines("customer_city")
        return (
            lines.filter("order_item_id = 1")
            .select("order_id", "customer_city")
            .collect()
        )

    assert merge_and_collect(5) == [(5, "5")]
    assert merge_and_collect(4) == [(5, "5")]
    assert merge_and_collect(6) == [(6, "6")]
    assert warehouse.read("line_versions").collect() == [(1, 6)]


def test_quarantine_accumulates_batches_without_duplicates(spark, warehouse, star):
    stages.import_star(warehouse, star)
    for feed_ids in ([1, 2, 2], [2, 3]):
        batch = [raw_row(None, feed_id=feed_id) for feed_id in feed_ids]
        merge.merge_feed(warehouse, create_df(spark, schemas.FEED_SCHEMA, batch))
    assert sorted(row.feed_id for row in warehouse.read("feed_excluded").collect()) == [
        1,
        2,
        3,
    ]


def test_merge_recovers_from_crash_during_partition_overwrite(
    warehouse, star, feed, monkeypatch
):
    stages.import_star(warehouse, star)
    original_writer = Warehouse._writer

    def fail_between_delete_and_rename(self, name, df):
        if name == FACT_TABLE:
            shutil.rmtree(f"{self.path(name)}/{MONTH_COLUMN}=201703")
            raise ConnectionError("gone")
        return original_writer(self, name, df)

    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(Warehouse, "_writer", fail_between_delete_and_rename)
        merge.merge_feed(warehouse, feed)
    with pytest.raises(IncompleteTableError):
        warehouse.read(FACT_TABLE)

    merge.merge_feed(warehouse, feed)
    assert [item_id for item_id, _ in collect_order_date_keys(warehouse)] == [
        1,
        2,
        3,
        4,
        5,
    ]


def test_merge_removes_cross_partition_duplicate_left_by_partial_merge(
    spark, warehouse, feed
):
    partially_merged = [*LINES, make_fact_row(1, order_date_key=20170301)]
    stages.import_star(warehouse, create_star_schema(spark, partially_merged))
    merge.merge_feed(warehouse, feed)
    assert [
        date_key
        for item_id, date_key in collect_order_date_keys(warehouse)
        if item_id == 1
    ] == [20170301]


def test_customer_upsert_preserves_keys_and_is_idempotent(warehouse, star, feed):
    warehouse.write("dim_customer", star.table("dim_customer"))
    changes = {
        row.customer_id: row
        for row in merge.upsert_customers(warehouse, feed).collect()
    }
    assert {customer_id: row.merge_action for customer_id, row in changes.items()} == {
        1: "updated",
        2: "inserted",
        None: "unchanged",
    }
    assert (changes[1].customer_key, changes[1].customer_city) == (1, "New")
    assert changes[2].customer_key > 7 and changes[2].previous_key is None

    stored_customers = collect_rows(warehouse.read("dim_customer"))
    rerun_changes = merge.upsert_customers(warehouse, feed)
    assert {row.merge_action for row in rerun_changes.collect()} == {"unchanged"}
    assert_same_rows(collect_rows(warehouse.read("dim_customer")), stored_customers)


def test_customer_upsert_recovers_from_failed_dimension_overwrite(
    warehouse, star, feed, monkeypatch
):
    warehouse.write("dim_customer", star.table("dim_customer"))
    original_write = Warehouse.write

    def failing_write(self, name, df):
        failing_df = df.filter("raise_error('lost') IS NULL")
        original_write(self, name, failing_df if name == "dim_customer" else df)

    with monkeypatch.context() as patched, pytest.raises(Exception, match="lost"):
        patched.setattr(Warehouse, "write", failing_write)
        merge.upsert_customers(warehouse, feed)
    assert not warehouse.has("dim_customer")

    merge.upsert_customers(warehouse, feed)
    assert {row.customer_id for row in warehouse.read("dim_customer").collect()} == {
        1,
        2,
        None,
    }


def test_incremental_otif_refresh_matches_full_recompute(warehouse, star, feed):
    stages.import_star(warehouse, star)
    marts.store_otif(warehouse, star)
    february_files = list_data_files(
        f"{warehouse.path('otif_monthly')}/{MONTH_COLUMN}=201702"
    )

    marts.refresh_otif(warehouse, star, silver.get_latest_messages(feed))
    refreshed = collect_rows(warehouse.read("otif_monthly").drop(MONTH_COLUMN))

    merge.merge_feed(warehouse, feed)
    assert_same_rows(
        refreshed, collect_rows(OTIF.over(star.with_fact(warehouse.read(FACT_TABLE))))
    )
    assert sorted(row["month_num"] for row in refreshed) == [2, 3]
    assert february_files and february_files <= list_data_files(
        warehouse.path("otif_monthly")
    )
