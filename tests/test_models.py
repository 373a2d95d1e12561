"""Test the statistical models' defining properties and holdout accuracy."""

import math
import random
from decimal import Decimal
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from quaymark.layers.star import Star
from quaymark.models import clusters, effects
from quaymark.plans import marts
from quaymark.queries import models
from tests.support import (
    read_denormalized_lines,
    make_fact_row,
    group_rows,
    collect_rows,
    create_star_schema,
)


def read_non_returned_lines(data_dir):
    return [
        line
        for line in read_denormalized_lines(data_dir)
        if not line["is_return_or_cancellation"]
    ]


def late_rate(lines):
    return fmean(line["is_late_delivery"] for line in lines)


def collect_probabilities(predictions):
    probabilities = dict(
        predictions.select("order_item_id", "late_probability").collect()
    )
    assert probabilities and all(0 <= p <= 1 for p in probabilities.values())
    return probabilities


def test_effects_fit_each_factor_level_and_have_zero_mean(spark, data_dir):
    lines = read_non_returned_lines(data_dir)
    result = models.late_rate_driver_effects(spark, data_dir).collect()
    rows_by_level = {(row.factor, row.factor_value): row for row in result}

    def sum_effects(line):
        return sum(
            rows_by_level[factor, line[factor]].effect for factor in effects.FACTORS
        )

    assert len(result) == sum(
        len(group_rows(lines, factor)) for factor in effects.FACTORS
    )
    for factor in effects.FACTORS:
        mean_effect = fmean(
            rows_by_level[factor, line[factor]].effect for line in lines
        )
        assert mean_effect == pytest.approx(0, abs=1e-9)
        for (level,), group in group_rows(lines, factor).items():
            row = rows_by_level[factor, level]
            assert (row.line_count, row.late_rate) == (
                len(group),
                pytest.approx(late_rate(group)),
            )
            fitted = row.overall_rate + fmean(map(sum_effects, group))
            assert fitted == pytest.approx(row.late_rate, abs=1e-9)


def test_region_effect_controls_for_shipping_mode(spark):
    region_mode_pairs = [(1, 1)] * 9 + [(1, 2)] + [(2, 1)] + [(2, 2)] * 9
    lines = [
        make_fact_row(
            n, geography_key=region, shipping_mode_key=mode, is_late_delivery=mode == 2
        )
        for n, (region, mode) in enumerate(region_mode_pairs)
    ]
    star = create_star_schema(
        spark,
        lines,
        geography=[{"geography_key": key, "order_region": f"R{key}"} for key in (1, 2)],
        shipping_mode=[
            {"shipping_mode_key": key, "shipping_mode": f"M{key}"} for key in (1, 2)
        ],
    )
    actual = dict(
        effects.estimate_lateness_effects(star)
        .select("factor_value", "effect")
        .collect()
    )
    assert actual == pytest.approx(
        {"M1": -0.5, "M2": 0.5, "R1": 0, "R2": 0, None: 0}, abs=1e-9
    )


def test_products_are_assigned_to_nearest_centroid(spark, data_dir):
    expected = {}
    for (key,), lines in group_rows(
        read_non_returned_lines(data_dir), "product_key"
    ).items():
        sales = sum(line["net_sales"] or 0 for line in lines)
        units = sum(line["order_quantity"] or 0 for line in lines)
        if key is not None and sales > 0 and units > 0:
            expected[key] = (
                float(sales) / units,
                units / len(group_rows(lines, "order_date_key")),
            )
    result = models.product_value_volume_clusters(spark, data_dir).collect()
    features = np.array([expected[row.product_key] for row in result])
    assert len(result) == len(expected)
    assert np.allclose(
        [(row.revenue_per_unit, row.velocity) for row in result], features
    )

    scaled = (np.log(features) - np.log(features).mean(axis=0)) / np.log(features).std(
        axis=0
    )
    in_cluster_1 = np.array([row.cluster_id == 1 for row in result])
    centroid_1 = scaled[in_cluster_1].mean(axis=0)
    centroid_2 = scaled[~in_cluster_1].mean(axis=0)
    margin = np.linalg.norm(scaled - centroid_2, axis=1) - np.linalg.norm(
        scaled - centroid_1, axis=1
    )
    assert np.all(np.where(in_cluster_1, margin, -margin) > -1e-9)
    assert centroid_1[0] >= centroid_2[0]


@pytest.mark.parametrize(
    ("prices", "cluster_ids"),
    [([], []), ([5, 5, 5], [1, 1, 1]), ([5] * 200 + [90], [2] * 200 + [1])],
    ids=["no-products", "all-alike", "one-outlier"],
)
def test_clustering_handles_degenerate_inputs(spark, prices, cluster_ids):
    lines = [
        make_fact_row(n, product_key=n, net_sales=Decimal(price))
        for n, price in enumerate(prices)
    ]
    result = sorted(
        clusters.cluster_products_by_value_volume(
            create_star_schema(spark, lines)
        ).collect()
    )
    assert [row.cluster_id for row in result] == cluster_ids


def test_model_beats_shipping_mode_baseline_on_holdout_year(
    spark, sample_dir, warehouse
):
    lines = read_non_returned_lines(sample_dir)
    train_lines = [
        line for line in lines if 20150101 <= line["order_date_key"] <= 20171231
    ]
    holdout_lines = [line for line in lines if line["order_date_key"] // 10000 == 2018]
    lines_by_mode = group_rows(train_lines, "shipping_mode_key")
    mode_rates = {
        key: late_rate(group)
        for (key,), group in lines_by_mode.items()
        if key is not None
    }
    overall_rate = late_rate(train_lines)

    def compute_brier_score(predict):
        return fmean(
            (predict(line) - line["is_late_delivery"]) ** 2 for line in holdout_lines
        )

    predictions = marts.forecast_lateness(
        warehouse, Star.from_folder(spark, sample_dir), 2018
    )
    probabilities = collect_probabilities(predictions)
    model_error = compute_brier_score(lambda line: probabilities[line["order_item_id"]])
    baseline_error = compute_brier_score(
        lambda line: mode_rates.get(line["shipping_mode_key"], overall_rate)
    )

    assert len(probabilities) == len(holdout_lines)
    assert model_error < baseline_error
    reported = warehouse.read("lateness_model_error").first()
    assert tuple(reported) == pytest.approx(
        (len(holdout_lines), model_error, baseline_error)
    )


def test_model_is_deterministic_and_has_no_target_leakage(
    spark, awkward_dir, awkward_star, warehouse
):
    is_late = col("is_late_delivery")
    outcome_overrides = {
        "is_late_delivery": when(col("order_date_key") > 20180000, ~is_late).otherwise(
            is_late
        ),
        "shipping_date_key": lit(20150101),
        "days_shipping_actual": lit(0),
        "shipping_delay_days": lit(0),
        "delivery_status": lit(""),
        "order_status": lit(""),
    }
    altered_star = awkward_star.with_fact(
        awkward_star.fact.withColumns(outcome_overrides).repartition(5)
    )
    original_predictions = models.late_delivery_model(spark, awkward_dir)
    altered_predictions = marts.forecast_lateness(warehouse, altered_star, 2018)
    assert collect_probabilities(original_predictions) == collect_probabilities(
        altered_predictions
    )


def test_model_learns_regional_effect(spark, warehouse):
    rng = random.Random(5)
    true_rates = {1: 0.2, 2: 0.7}
    lines = [
        make_fact_row(
            n, geography_key=region, is_late_delivery=rng.random() < true_rates[region]
        )
        for n, region in enumerate([1, 2] * 2500)
    ]
    lines += [
        make_fact_row(-region, geography_key=region, order_date_key=20180305)
        for region in (1, 2)
    ]
    geographies = [
        {"geography_key": key, "order_region": f"R{key}"} for key in true_rates
    ]
    predictions = marts.forecast_lateness(
        warehouse, create_star_schema(spark, lines, geography=geographies), 2018
    )
    for row in predictions.collect():
        assert math.isclose(
            row.late_probability, true_rates[-row.order_item_id], abs_tol=0.05
        )


def test_single_large_late_order_does_not_bias_weekday_effect(spark, warehouse):
    sunday_lines = [make_fact_row(n, is_late_delivery=n % 2 == 0) for n in range(2000)]
    monday_order = {
        "order_id": -1,
        "order_date_key": 20170306,
        "is_late_delivery": True,
    }
    lines = [
        *sunday_lines,
        *(make_fact_row(n, **monday_order) for n in range(2000, 3000)),
    ]
    star = create_star_schema(
        spark, [*lines, make_fact_row(-2, order_date_key=20180305)]
    )
    assert collect_probabilities(marts.forecast_lateness(warehouse, star, 2018)) == {
        -2: pytest.approx(0.5, abs=0.02)
    }


def test_probability_defaults_to_half_without_training_data(spark, warehouse):
    star = create_star_schema(
        spark, [make_fact_row(1, order_date_key=20180305, shipping_mode_key=None)]
    )
    (prediction,) = collect_rows(marts.forecast_lateness(warehouse, star, 2018))
    assert prediction["late_probability"] == 0.5


def test_line_with_invalid_date_key_is_scored(spark, warehouse):
    star = create_star_schema(
        spark, [make_fact_row(1), make_fact_row(2, order_date_key=20180231)]
    )
    assert list(
        collect_probabilities(marts.forecast_lateness(warehouse, star, 2018))
    ) == [2]
