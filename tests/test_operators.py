"""Test the DataFrame operators against brute-force results and check their plans under key skew."""

import random
import statistics

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from quaymark.operators.joins import left_join_null_safe, lookup_join, upsert_rows
from quaymark.operators.least_squares import fit_additive_effects
from quaymark.operators.median import exact_median
from quaymark.operators.ranking import first_per_key, assign_surrogate_keys
from quaymark.operators.subtotals import compute_entity_subtotals, cube_grouping_sets
from quaymark.session import session_settings
from tests.support import (
    assert_same_rows,
    create_df,
    group_rows,
    get_executed_plan,
    collect_rows,
)

NUM_ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """A third of the rows have key 0, a sixth have a null key, and the rest have unique keys."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).when(row_id % 6 != 1, row_id)
    return spark.range(NUM_ROWS, numPartitions=4).withColumn("key", key)


@pytest.fixture
def members(spark):
    return spark.range(0, NUM_ROWS, 2).select(
        col("id").alias("key"), (-col("id")).alias("label")
    )


def test_lookup_join_broadcasts_small_dimension(skewed, members):
    assert "BroadcastHashJoin" in get_executed_plan(
        lookup_join(skewed, members, ["key"], spread_by="id")
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_mitigates_skew_for_large_dimension(
    spark, skewed, members, nothing_is_small, how
):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined = lookup_join(skewed, members, ["key"], how, spread_by="id")
        partition_sizes = dict(joined.groupBy(spark_partition_id()).count().collect())
    assert "Broadcast" not in get_executed_plan(joined)
    assert max(partition_sizes.values()) < sum(partition_sizes.values()) / 4
    assert set(joined.collect()) == set(skewed.join(members, "key", how).collect())
    assert sum(partition_sizes.values()) == skewed.join(members, "key", how).count()


def test_null_safe_join_handles_null_keys_and_empty_key_list(spark):
    groups = create_df(
        spark, {"key": "string"}, [{"key": "a"}, {"key": None}, {"key": "b"}]
    )
    measures = create_df(
        spark, {"key": "string", "n": "int"}, [{"key": "a", "n": 1}, {"n": 2}]
    )
    assert dict(left_join_null_safe(groups, measures, ["key"]).collect()) == {
        "a": 1,
        None: 2,
        "b": None,
    }
    total = measures.agg(F.sum("n").alias("n"))
    assert dict(left_join_null_safe(groups, total, []).collect()) == {
        "a": 3,
        None: 3,
        "b": 3,
    }


def test_upsert_rows_updates_and_inserts(spark):
    existing = spark.range(3).withColumn("state", lit("old"))
    incoming = spark.range(2, 4).withColumn("state", lit("new"))
    merged = upsert_rows(existing, incoming, "id").collect()
    assert sorted(merged) == [(0, "old"), (1, "old"), (2, "new"), (3, "new")]


def test_first_per_key_drops_rows_before_shuffle(skewed):
    plan = get_executed_plan(first_per_key(skewed, ["key"], [desc("id")]))
    before_shuffle = plan.partition("Exchange hashpartitioning")[2]
    assert "WindowGroupLimit" in before_shuffle and "Partial" in before_shuffle


def test_surrogate_keys_are_unique_above_offset_and_independent_of_partitioning(spark):
    keys_by_id = dict(
        assign_surrogate_keys(spark.range(5000), ["id"], "key", 2**40).collect()
    )
    assert len(set(keys_by_id.values())) == 5000 and min(keys_by_id.values()) > 2**40
    repartitioned = spark.range(5000).repartition(3)
    assert (
        dict(assign_surrogate_keys(repartitioned, ["id"], "key", 2**40).collect())
        == keys_by_id
    )


def test_surrogate_key_overflow_raises(spark):
    with pytest.raises(SparkRuntimeException, match="no key is left"):
        assign_surrogate_keys(spark.range(3), ["id"], "key", 2**63 - 1).collect()


def test_subtotals_count_distinct_entities(spark):
    choice = random.Random(3).choice
    rows = [
        {
            "entity": choice([None, 0, 0, 0, 0, *range(150)]),
            "a": choice(["x", "y", None]),
            "b": choice([1, 2, None]),
            "value": choice([0, 0, 1, 5]),
        }
        for _ in range(300)
    ]
    expected = [
        {"by_a": "a" in grouping, "by_b": "b" in grouping, "a": None, "b": None}
        | dict(zip(grouping, values))
        | {
            "row_count": len(group),
            "total": sum(row["value"] for row in group),
            "entities": len({row["entity"] for row in group}),
            "valued": len({row["entity"] for row in group if row["value"]}),
        }
        for grouping in cube_grouping_sets(["a", "b"])
        for values, group in group_rows(rows, *grouping).items()
    ]
    subtotals = compute_entity_subtotals(
        create_df(
            spark, {"entity": "bigint", "a": "string", "b": "int", "value": "int"}, rows
        ),
        "entity",
        by=["a", "b"],
        groupings=cube_grouping_sets(["a", "b"]),
        sums={"total": col("value")},
        counts={"entities": lit(True), "valued": col("total") > 0},
    )
    assert_same_rows(collect_rows(subtotals), expected)


@pytest.mark.parametrize(
    "values",
    [
        [7.0],
        [1.0, 2.0, None],
        [0.0] * 500 + [1.0] * 500,
        [5.0] * 20_000 + [float(n) for n in range(-20_000, 20_001)],
        [random.Random(n).lognormvariate(0, 3) for n in range(40_000)],
    ],
    ids=["one", "even", "two-values", "hot-middle", "all-different"],
)
def test_median_is_exact_with_small_candidate_limit(spark, values):
    df = create_df(spark, {"value": "double"}, ({"value": value} for value in values))
    expected = statistics.median(value for value in values if value is not None)
    assert exact_median(df, "median", max_candidates=3).first().median == expected


def test_median_of_all_null_input_is_null(spark):
    assert (
        exact_median(create_df(spark, {"value": "double"}, [{}]), "median")
        .first()
        .median
        is None
    )


def test_additive_effects_match_ridge_solution(spark):
    cells = [("x", "u", 3.0, 1.5), ("x", None, 1.0, -1.0), ("y", "u", 2.0, 0.5)]
    schema = {"a": "string", "b": "string", "weight": "double", "excess": "double"}
    levels = [("a", "x"), ("a", "y"), ("b", "u"), ("b", None)]
    design = np.array(
        [[level in (("a", a), ("b", b)) for level in levels] for a, b, *_ in cells]
    )
    weight, excess = np.array([cell[2:] for cell in cells]).T
    ridge = 200.0
    expected = np.linalg.solve(
        design.T * weight @ design + ridge * np.eye(4), design.T @ excess
    )

    df = create_df(spark, schema, (dict(zip(schema, cell)) for cell in cells))
    effects = fit_additive_effects(df, ["a", "b"], ridge).collect()
    actual = {(row.factor, row.factor_value): row.effect for row in effects}
    assert actual == pytest.approx(dict(zip(levels, expected)), abs=1e-9)


def test_additive_effects_fit_nearly_collinear_high_cardinality_factors(spark):
    """The two factors have the same value on 1,000 of every 1,001 lines."""
    rng, num_levels = random.Random(5), 1_500
    cells = [
        {
            "a": str(n),
            "b": str(b),
            "weight": weight,
            "excess": weight * (rng.random() - 0.5),
        }
        for n in range(num_levels)
        for b, weight in ((n, 1000.0), ((n + 1) % num_levels, 1.0))
    ]
    schema = {"a": "string", "b": "string", "weight": "double", "excess": "double"}
    effect_rows = fit_additive_effects(
        create_df(spark, schema, cells), ["a", "b"]
    ).collect()
    effects = {(row.factor, row.factor_value): row.effect for row in effect_rows}
    for group in [*group_rows(cells, "a").values(), *group_rows(cells, "b").values()]:
        fitted = sum(
            c["weight"] * (effects["a", c["a"]] + effects["b", c["b"]]) for c in group
        )
        assert abs(fitted - sum(c["excess"] for c in group)) < 1e-6 * 1001
