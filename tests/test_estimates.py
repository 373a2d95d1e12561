"""Test sketch-based estimates against exact results."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from quaymark.quality import estimates
from quaymark.queries import dashboard, quality, sql
from tests.support import read_rows, collect_rows, run_sql


def approx_estimate(exact):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_column_cardinality(spark, data_dir):
    raw_rows = read_rows(data_dir, "orders_raw")
    result = quality.approx_column_cardinality(spark, data_dir).collect()
    assert [row.column_name for row in result] == list(raw_rows[0])
    for name, non_null_count, approx_distinct in result:
        values = [row[name] for row in raw_rows if row[name] is not None]
        assert non_null_count == len(values)
        assert approx_distinct == approx_estimate(len(set(values)))


def test_cardinality_of_empty_strings_nulls_and_unique_values(spark):
    columns = {"blank": lit(""), "missing": lit(None), "id": col("id")}
    raw_df = spark.range(300_000).select(
        *(column.cast("string").alias(name) for name, column in columns.items())
    )
    assert estimates.estimate_column_cardinality(raw_df).collect() == [
        ("blank", 300_000, 1),
        ("missing", 0, 0),
        ("id", 300_000, approx_estimate(300_000)),
    ]


def test_quantile_rank_error_is_within_tolerance(spark, data_dir):
    raw_rows = read_rows(data_dir, "orders_raw")
    result = quality.approx_sales_quantiles(spark, data_dir).collect()
    assert len(result) == len(estimates.AMOUNT_COLUMNS) * len(estimates.PERCENTILES)
    for name, percentile, count, estimate in result:
        texts = (row[name] or "" for row in raw_rows)
        values = [
            float(text) for text in texts if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text)
        ]
        assert count == len(values) and estimate in values
        assert (
            sum(value < estimate for value in values)
            <= (percentile / 100 + 0.001) * count + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= (percentile / 100 - 0.001) * count - 1
        )


def test_quantiles_are_null_without_numeric_values(spark):
    raw_df = spark.range(1).select(lit("n/a").alias("sales"))
    assert estimates.estimate_quantiles(raw_df, ["sales"], [50]).collect() == [
        ("sales", 50, 0, None)
    ]


def test_monthly_sketches_roll_up_to_quarters_and_years(spark, data_dir):
    def index_by_period(rows):
        return {
            (row["market"], row["period_type"], row["period_start"]): row
            for row in rows
        }

    exact = index_by_period(
        run_sql(data_dir, sql.load_statement("distinct_counts_by_period")).to_pylist()
    )
    estimated = index_by_period(
        collect_rows(dashboard.approx_distinct_rollup(spark, data_dir))
    )
    assert (
        estimated.keys() == exact.keys() and (None, "year", date(2017, 1, 1)) in exact
    )
    for period, row in estimated.items():
        assert row["total_order_items"] == exact[period]["items"]
        assert row["approx_orders"] == approx_estimate(exact[period]["orders"])
        assert row["approx_customers"] == approx_estimate(exact[period]["customers"])
