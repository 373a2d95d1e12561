"""Test every query that has an exact result against its DuckDB reference SQL."""

from pathlib import Path

import pytest

from quaymark.queries import sql
from quaymark.queries.registry import QUERIES
from tests.support import assert_same_rows, get_executed_plan, run_sql, write_table

# Queries whose surrogate key only needs to be unique: (statement for the other columns, key column).
SURROGATE_KEY_QUERIES = {
    "dim_customer_build": ("customer_members", "customer_key"),
    "dim_product_build": ("product_members", "product_key"),
    "dim_geography_build": ("geography_members", "geography_key"),
    "dim_shipping_mode_build": ("shipping_mode_members", "shipping_mode_key"),
    "customer_upsert_feed": ("upserted_customers", "customer_key"),
}
EXACT_QUERIES = [
    name for name in QUERIES if sql.has_statement(name) or name in SURROGATE_KEY_QUERIES
]
SLOW_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


def check_query(spark, query_name, data_dir):
    result = QUERIES[query_name](spark, data_dir)
    actual = result.toArrow()
    statement_name, surrogate_key = SURROGATE_KEY_QUERIES.get(
        query_name, (query_name, None)
    )
    if surrogate_key:
        assert len(actual[surrogate_key].drop_null().unique()) == len(actual)
        actual = actual.drop_columns(surrogate_key)
    expected = run_sql(data_dir, sql.load_statement(statement_name))

    assert {f.name: f.type for f in actual.schema} == {
        f.name: f.type for f in expected.schema
    }
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
    plan = get_executed_plan(result)
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_sql(spark, data_dir, name):
    check_query(spark, name, data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "bi_flat_export",
        "dashboard_refresh",
        "measure_view_crosscheck",
        "silver_dedup",
        "customer_upsert_feed",
        "fact_merge_feed",
        "stream_order_otif",
    ],
)
def test_query_matches_reference_sql_on_large_table_path(
    spark, sample_dir, nothing_is_small, name
):
    check_query(spark, name, sample_dir)


@pytest.mark.parametrize(
    "name",
    [
        "warehouse_rebuild",
        "profile_log",
        "column_completeness",
        "numeric_range_profile",
        "silver_reconciliation",
        "star_constraint_audit",
        "executive_kpis",
        "late_rate_matrix",
        "department_category_rollup",
        "sales_orders_yoy",
        "otif_incremental_refresh",
        "stream_silver_upsert",
    ],
)
def test_query_matches_reference_sql_on_empty_tables(
    spark, tmp_path, awkward_dir, name
):
    for table_path in Path(awkward_dir).glob("*.parquet"):
        write_table(tmp_path, table_path.stem, [])
    check_query(spark, name, str(tmp_path))
