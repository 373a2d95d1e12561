"""Tests for decision-support reports, using synthetic order lines and hand-calculated results."""

import random
from datetime import date
from decimal import Decimal

import pytest

from quaymark.functions.dates import Calendar
from quaymark.layers.star import Star
from quaymark.reports import backlog, delivery, products, reviews
from tests.support import make_fact_row, create_star_schema

CHANGE_DAY = date(2018, 7, 1)
BEFORE = 20180630
AFTER = 20180701
CATEGORIES = [
    {"product_key": key, "category_name": name} for key, name in enumerate("ABC", 1)
]


def test_region_intervention_compares_region_with_pooled_other_regions(spark):
    cases = [
        (1, BEFORE, 6),
        (1, AFTER, 2),
        (2, BEFORE, 6),
        (2, AFTER, 6),
        (3, AFTER, 2),
    ]
    fact_rows = [
        make_fact_row(
            n, geography_key=geo_key, order_date_key=date_key, days_shipping_actual=days
        )
        | {"is_late_delivery": days > 4}
        for n, (geo_key, date_key, days) in enumerate(
            [*cases, (1, 20180631, 9), (1, 20180929, 9)]
        )
    ]
    regions = [
        {"geography_key": key, "order_region": name}
        for key, name in enumerate("ABC", 1)
    ]
    review_df = reviews.region_intervention(
        create_star_schema(spark, fact_rows, geography=regions), CHANGE_DAY
    )
    region_a, _, region_c = sorted(review_df.collect())
    assert region_a == ("A", 1, 1, 1.0, 0.0, -1.0, -0.5, 6.0, 2.0, -4.0, -2.0)
    assert region_c == ("C", 0, 1, None, 0.0, None, -0.5, None, 2.0, None, -2.0)


def test_discount_policy_compares_category_with_median_of_other_categories(spark):
    discount_rates = {BEFORE: ("0.5", "0.1", "0.2"), AFTER: ("0.2", "0.1", "0.2")}
    fact_rows = [
        make_fact_row(
            date_key + product_key,
            product_key=product_key,
            order_date_key=date_key,
            discount_rate=Decimal(rate),
            profit_per_order=5 - 10 * Decimal(rate),
        )
        for date_key in discount_rates
        for product_key, rate in enumerate(discount_rates[date_key], 1)
    ]
    review_df = reviews.discount_policy(
        create_star_schema(spark, fact_rows, product=CATEGORIES), CHANGE_DAY
    )
    category, *metrics, moved_closer = min(review_df.collect())
    assert metrics == pytest.approx([0.5, 0.2, 0.0, 0.3, 0.35, 0.05, -0.35, -0.05])
    assert (category, moved_closer) == ("A", True)


def test_strategy_trend_compares_category_year_over_year(spark):
    fact_rows = [
        make_fact_row(1, order_date_key=20160305, profit_per_order=Decimal(1)),
        make_fact_row(2, order_id=2, order_quantity=3, profit_per_order=Decimal(4)),
        make_fact_row(3, order_id=2, profit_per_order=Decimal(4)),
    ]
    trend_rows = products.strategy_trend(
        create_star_schema(spark, fact_rows, product=CATEGORIES)
    ).collect()
    metrics_by_month = {(row.year, row.month_num): row[3:] for row in trend_rows}
    assert len(trend_rows) == len(metrics_by_month) == 48
    assert metrics_by_month[2017, 3] == pytest.approx(
        (4.0, 20, 1, 0.4, 2.0, 20.0, 0.3, 10.0)
    )
    assert metrics_by_month[2018, 3] == (0.0, None, 0, 0.0, 0.0, 0.0, None, None)


def test_backlog_counts_order_with_overlapping_lines_once(spark):
    intervals = [
        (20170301, 20170304, 2),
        (20170302, 20170303, None),
        (20170305, 20170305, 0),
    ]
    fact_rows = [
        make_fact_row(
            n, order_id=1, order_date_key=order_date, shipping_date_key=shipping_date
        )
        | {"days_shipping_scheduled": scheduled_days}
        for n, (order_date, shipping_date, scheduled_days) in enumerate(intervals)
    ]
    daily_df = backlog.daily_backlog(create_star_schema(spark, fact_rows))
    march_df = daily_df.filter(
        "full_date BETWEEN '2017-03-01' AND '2017-03-05'"
    ).orderBy("full_date")
    assert [row[2:] for row in march_df.collect()] == [
        (1, 0, 1, 1, 10, 0),
        (1, 0, 2, 1, 20, 0),
        (0, 1, 1, 1, 10, 1),
        (0, 1, 0, 0, 0, 0),
        (1, 1, 0, 0, 0, 0),
    ]


@pytest.mark.parametrize(
    ("effect", "fewest", "most"), [(0.0, 0.01, 0.1), (0.5, 0.95, 1)]
)
def test_late_rate_spread_detects_segment_effect_at_order_level(
    spark, effect, fewest, most
):
    """An order's four lines share one outcome. Each quarter has one late order with no segment."""
    rng = random.Random(7)
    calendar = Calendar(1970, 2019)
    orders = []
    for date_key in (
        year * 10_000 + mmdd
        for year in calendar.years
        for mmdd in (101, 401, 701, 1001)
    ):
        orders.append((date_key, None, True))
        for segment in rng.choices([1, 2, 3], k=90):
            orders.append(
                (date_key, segment, rng.random() < 0.4 + effect * (segment == 1))
            )
    fact_rows = [
        make_fact_row(
            4 * n + line, order_id=n, order_date_key=date_key, customer_key=customer_key
        )
        | {"is_late_delivery": is_late}
        for n, (date_key, customer_key, is_late) in enumerate(orders)
        for line in range(4)
    ]
    customers = [
        {"customer_key": key, "customer_segment": str(key)} for key in (1, 2, 3)
    ]
    star = Star(
        create_star_schema(spark, fact_rows, customer=customers).table, calendar
    )
    quarters = delivery.late_rate_spread(star).collect()
    assert fewest <= sum(row.differs for row in quarters) / len(quarters) <= most
    assert {
        (row.compared_groups, row.unknown_orders, row.unknown_rate) for row in quarters
    } == {(3, 1, 1.0)}
    assert effect or all(row.highest_rate < 1 for row in quarters)
