"""Tests for the duplicate prefilter, which lets single-version lines skip silver's full-row sort."""

from collections import Counter
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from quaymark.layers import silver
from quaymark.operators import ranking
from quaymark.queries.registry import QUERIES
from quaymark.sources.warehouse import read_table
from tests.support import jobs_started, raw_row, write_table


@pytest.mark.parametrize("words", [1, ranking.MARK_WORDS])
def test_prefilter_preserves_rows_and_has_no_false_negatives(spark, words):
    duplicate_keys = [None, -1, -(2**63), 2**63 - 1, *range(20)]
    keys = [*duplicate_keys, *duplicate_keys, *range(500)]
    df = spark.createDataFrame([(key,) for key in keys], "key bigint")
    with patch.object(ranking, "MARK_WORDS", words):
        splits = ranking.split_duplicate_candidates(df, col("key"))
    unique_keys, candidate_keys = (
        [row.key for row in split_df.collect()] for split_df in splits
    )
    assert Counter(unique_keys + candidate_keys) == Counter(keys)
    assert unique_keys and set(unique_keys).isdisjoint(duplicate_keys)
    assert (set(candidate_keys) > set(duplicate_keys)) == (words == 1)


def test_prefilter_is_lazy_and_preserves_dedup_result(
    spark, data_dir, nothing_is_small
):
    raw_df = read_table(spark, data_dir, "orders_raw")
    with jobs_started(spark) as jobs:
        latest_df = silver.get_latest_versions(raw_df, sift=True)
    assert jobs == []
    assert Counter(latest_df.collect()) == Counter(
        silver.get_latest_versions(raw_df).collect()
    )


@pytest.mark.parametrize(
    ("name", "column", "values"),
    [
        ("dim_geography_build", "order_city", ["A", "New"]),
        ("dim_product_build", "product_price", [2]),
        ("dim_shipping_mode_build", "shipping_mode", ["Same Day", "Standard Class"]),
        ("silver_quarantine", "reason", ["no_dates", "no_id"]),
        ("silver_reconciliation", "silver_rows", [101]),
        ("silver_remaining_labels", "row_count", [101, 100, 1]),
        ("silver_revenue_reconciliation", "silver_sales", [1010]),
        ("dimension_conflicts", "line_count", [101]),
        ("silver_build", "order_item_id", range(101)),
    ],
)
def test_build_sorts_only_rows_with_duplicate_keys(
    spark, tmp_path, name, column, values
):
    old = {
        "order_city": "Old",
        "shipping_mode": "Barge",
        "order_item_product_price": "1",
    }
    new = {
        "order_city": "New",
        "shipping_mode": "same day",
        "order_item_product_price": "2",
    }
    versions = [raw_row("0100", order_date="3/4/2017", **old), raw_row(100, **new)]
    invalid_rows = [raw_row(101, shipping_date=None, **old), raw_row(None, **old)]
    write_table(
        tmp_path, "orders_raw", [*map(raw_row, range(100)), *versions, *invalid_rows]
    )
    with patch.object(silver, "first_per_key", wraps=silver.first_per_key) as dedup_spy:
        result = QUERIES[name](spark, str(tmp_path)).collect()
    assert Counter(row[column] for row in result) == Counter(values)
    (dedup_call,) = dedup_spy.call_args_list
    assert sorted(row.order_item_id for row in dedup_call.args[0].collect()) == [
        "0100",
        "100",
    ]
