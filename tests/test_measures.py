"""Test all business measures against a brute-force reference that refilters the lines per cell."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from itertools import product

import pytest

from quaymark.functions.dates import Calendar
from quaymark.layers.star import Star
from quaymark.measures import catalog
from quaymark.measures.selection import LATE_FLAG, RETURN_FLAG, Selection
from quaymark.queries import dashboard
from tests.support import (
    assert_same_rows,
    read_denormalized_lines,
    make_fact_row,
    group_rows,
    read_rows,
    collect_rows,
    create_star_schema,
)

CALENDAR_ATTRIBUTES = {
    "year": lambda day: day.year,
    "quarter": lambda day: (day.month + 2) // 3,
    "month_num": lambda day: day.month,
}
CATEGORY_CARDS = (
    "top_category",
    "top_category_share",
    "avg_sales_velocity",
    "slowest_sales_velocity",
    "slowest_category",
)
FIRST_DAY = Calendar().first_day.toordinal()
LAST_DAY = Calendar().last_day.toordinal()
DATES_BY_KEY = {
    int(f"{day:%Y%m%d}"): day
    for day in map(date.fromordinal, range(FIRST_DAY, LAST_DAY + 1))
}


def get_non_null_values(lines, column):
    return [line[column] for line in lines if line[column] is not None]


def total(lines, column):
    return (
        sum(get_non_null_values(lines, column))
        if get_non_null_values(lines, column)
        else None
    )


def mean(lines, column):
    values = get_non_null_values(lines, column)
    return float(sum(values)) / len(values) if values else None


def distinct(rows, column):
    return len({row[column] for row in rows})


def divide(dividend, divisor):
    if not divisor:
        return 0.0
    return None if dividend is None else float(dividend) / float(divisor)


def nulls_first_key(name):
    return name is not None, name or ""


def kept(lines):
    return [line for line in lines if not line["is_return_or_cancellation"]]


def velocity(lines):
    active_days = distinct(kept(lines), "order_date_key")
    return Fraction(total(kept(lines), "order_quantity") or 0, active_days or 1)


def format_velocity_card(units_per_day):
    unrounded = Decimal(units_per_day.numerator) / units_per_day.denominator
    return f"{unrounded.quantize(Decimal('0.01'), ROUND_HALF_UP) + 0} Units/Day"


def compute_base_measures(lines):
    sales = total(lines, "net_sales")
    profit = total(lines, "profit_per_order")
    units = total(lines, "order_quantity")
    discounts = total(lines, "discount_amount")
    late_count = sum(line["is_late_delivery"] for line in kept(lines))
    orders = group_rows(lines, "order_id").values()
    otif_count = sum(
        kept(order) == order
        and max([0, *get_non_null_values(order, "shipping_delay_days")]) == 0
        for order in orders
    )
    return {
        "total_sales": sales,
        "total_gross_sales": total(lines, "gross_sales"),
        "discount_impact": None if discounts is None else -discounts,
        "total_profit": profit,
        "total_units_sold": units,
        "total_order_items": len(lines),
        "total_orders": len(orders),
        "total_customers": distinct(lines, "customer_key"),
        "profit_margin": divide(profit, sales),
        "avg_revenue_per_unit": divide(sales, units),
        "avg_discount": mean(lines, "discount_rate"),
        "avg_lead_time_days": mean(lines, "days_shipping_actual"),
        "avg_shipping_delay_days": mean(lines, "shipping_delay_days"),
        "late_order_items": late_count,
        "late_delivery_rate": divide(late_count, len(kept(lines))),
        "on_time_delivery_rate": 1 - divide(late_count, len(kept(lines))),
        "return_count": len(lines) - len(kept(lines)),
        "return_rate": divide(len(lines) - len(kept(lines)), len(lines)),
        "otif_orders": otif_count,
        "otif_rate": divide(otif_count, len(orders)),
        "velocity": float(velocity(lines)),
    }


class ResultCell:
    """One result row. ``context`` maps each filtered column to its allowed values."""

    def __init__(self, tables, context, role):
        self.tables = tables
        self.context = context
        self.role = role

    def allows(self, row, ignored_columns=()):
        filter_columns = (
            name for name in self.context if name in row and name not in ignored_columns
        )
        return all(row[name] in self.context[name] for name in filter_columns)

    def allows_day(self, day):
        date_columns = (name for name in CALENDAR_ATTRIBUTES if name in self.context)
        return all(
            day and CALENDAR_ATTRIBUTES[name](day) in self.context[name]
            for name in date_columns
        )

    def lines(self, ignored_columns=(), role=None, on=None):
        return [
            line
            for line in self.tables["lines"]
            if self.allows(line, ignored_columns)
            and (on or self.allows_day)(
                DATES_BY_KEY.get(line[f"{role or self.role}_key"])
            )
        ]

    def across(self, column):
        return {
            value: lines
            for (value,), lines in group_rows(self.lines([column]), column).items()
        }

    def measures(self):
        current = compute_base_measures(self.lines())
        steps = self.context.get(catalog.WATERFALL_STEP_COLUMN, ())
        by_shipping_date = compute_base_measures(self.lines(role="shipping_date"))
        geographies = [row for row in self.tables["dim_geography"] if self.allows(row)]
        products = [row for row in self.tables["dim_product"] if self.allows(row)]
        measures = (
            current
            | self.periods(current)
            | self.categories()
            | self.segments()
            | self.regions(current)
        )
        return measures | {
            "waterfall_value": (
                current[catalog.WATERFALL_STEPS[steps[0]]] if len(steps) == 1 else None
            ),
            "late_rate_by_shipping_date": by_shipping_date["late_delivery_rate"],
            "total_countries": distinct(geographies, "order_country"),
            "total_markets": distinct(geographies, "market"),
            "total_departments": distinct(products, "department_id"),
            "active_categories": distinct(products, "category_id"),
        }

    def a_year_earlier(self):
        def is_in_prior_year_period(day):
            return (
                day
                and day.year < 2018
                and self.allows_day(date(day.year + 1, day.month, 1))
            )

        return self.lines(on=is_in_prior_year_period)

    def shows_anything(self):
        if self.lines() or self.a_year_earlier() or self.lines(role="shipping_date"):
            return True
        return self.to_date()["sales_ytd"] is not None

    def periods(self, current):
        prior_lines = self.a_year_earlier()
        prior = (
            compute_base_measures(prior_lines)
            if prior_lines
            else dict.fromkeys(current)
        )
        measures = {
            name: prior[base] for name, base in catalog.PRIOR_YEAR_MEASURES.items()
        }
        for name, base in catalog.YOY_GROWTH_MEASURES.items():
            measures[name] = divide(
                (current[base] or 0) - (prior[base] or 0), prior[base]
            )
        return measures | self.to_date()

    def to_date(self):
        measures = {}
        end = next(filter(self.allows_day, reversed(DATES_BY_KEY.values())))
        period_starts = {
            "sales_mtd": end.replace(day=1),
            "sales_ytd": date(end.year, 1, 1),
        }
        for name, start in period_starts.items():
            measures[name] = total(
                self.lines(on=lambda d: d and start <= d <= end), "net_sales"
            )
        return measures

    def categories(self):
        lines_by_category = self.across("category_name")
        sales = {
            name: total(rows, "net_sales") for name, rows in lines_by_category.items()
        }
        with_sales = [name for name in sales if sales[name] is not None]
        top_category = max(
            with_sales,
            key=lambda name: (sales[name], nulls_first_key(name)),
            default=None,
        )
        all_sales = total(self.tables["lines"], "net_sales")
        velocities = {name: velocity(rows) for name, rows in lines_by_category.items()}
        top_velocities = [
            x
            for x in velocities.values()
            if sum(v > x for v in velocities.values()) < 5
        ]
        if not lines_by_category:
            return dict.fromkeys(CATEGORY_CARDS)
        return {
            "top_category": top_category,
            "top_category_share": (
                divide(sales[top_category], all_sales) if with_sales else None
            ),
            "avg_sales_velocity": format_velocity_card(
                sum(top_velocities) / len(top_velocities)
            ),
            "slowest_sales_velocity": format_velocity_card(min(velocities.values())),
            "slowest_category": max(
                velocities, key=lambda name: (-velocities[name], nulls_first_key(name))
            ),
        }

    def segments(self):
        lines_by_segment = self.across("customer_segment")
        sizes = {
            name: distinct(rows, "customer_key")
            for name, rows in lines_by_segment.items()
        }
        selected_sizes = [
            sizes[name] for name in sizes if self.allows({"customer_segment": name})
        ]
        top_segment = max(
            sizes, key=lambda name: (sizes[name], nulls_first_key(name)), default=None
        )
        return {
            "top_segment": top_segment,
            "segment_share": divide(sum(selected_sizes), sum(sizes.values())),
            "top_segment_share": divide(
                max(selected_sizes, default=0), sum(sizes.values())
            ),
        }

    def regions(self, current):
        by_region = {
            name: compute_base_measures(rows)
            for name, rows in self.across("order_region").items()
        }
        rates = {name: measures["otif_rate"] for name, measures in by_region.items()}
        sales = dict.fromkeys(
            get_non_null_values(self.tables["dim_geography"], "order_region"), 0
        )
        sales |= {
            name: measures["total_sales"] or 0 for name, measures in by_region.items()
        }
        lowest_otif_region = min(
            rates,
            key=lambda name: (rates[name], name is None, name or ""),
            default=None,
        )
        return {
            "weakest_region": lowest_otif_region,
            "weakest_region_otif": min(rates.values(), default=None),
            "region_sales_rank": 1
            + sum(v > (current["total_sales"] or 0) for v in sales.values()),
        }


def compute_expected_measures(data_dir, selection):
    tables = {
        name: read_rows(data_dir, name) for name in ("dim_geography", "dim_product")
    }
    tables["lines"] = read_denormalized_lines(data_dir)
    domains = {
        name: set(map(extract, DATES_BY_KEY.values()))
        for name, extract in CALENDAR_ATTRIBUTES.items()
    }
    domains |= {
        catalog.WATERFALL_STEP_COLUMN: catalog.WATERFALL_STEPS
    } | selection.filters
    lines = tables["lines"]
    group_domains = (
        domains.get(name) or {line[name] for line in lines} for name in selection.by
    )

    expected = []
    for values in product(*group_domains):
        keys = dict(zip(selection.by, values))
        context = selection.filters | {name: [value] for name, value in keys.items()}
        cell = ResultCell(tables, context, selection.date_role)
        if cell.shows_anything():
            expected.append(keys | cell.measures())
    return expected


def test_catalog_has_54_unique_measures():
    assert len(set(catalog.MEASURES)) == len(catalog.MEASURES) == 54


def test_measures_on_demand_matches_reference(spark, awkward_dir):
    selection = Selection(
        ("year", "order_region", "customer_segment"),
        {catalog.WATERFALL_STEP_COLUMN: ["Gross Sales"]},
    )
    result = dashboard.measures_on_demand(spark, awkward_dir)
    assert_same_rows(
        collect_rows(result), compute_expected_measures(awkward_dir, selection)
    )


@pytest.mark.parametrize(
    "selection",
    [
        Selection(),
        Selection(
            ("month_num", "category_name", catalog.WATERFALL_STEP_COLUMN),
            {"year": [2018], "customer_segment": ["Corporate", None]},
        ),
        Selection(
            ("year", "shipping_mode"),
            {
                "quarter": [1, 2],
                "market": ["Veldmark"],
                "order_status": ["COMPLETE", None],
            },
            date_role="shipping_date",
        ),
    ],
    ids=["everything", "filtered-year", "shipping-date"],
)
def test_measures_match_reference_across_selections(
    awkward_star, awkward_dir, selection
):
    result = catalog.evaluate_measures(awkward_star, catalog.MEASURES, selection)
    assert_same_rows(
        collect_rows(result), compute_expected_measures(awkward_dir, selection)
    )


@pytest.mark.parametrize(
    ("query", "by", "measures"),
    [
        (
            dashboard.late_rate_by_date_role,
            ("year", "month_num"),
            ["late_rate_by_shipping_date"],
        ),
        (
            dashboard.sales_orders_yoy,
            ("year", "month_num"),
            ["sales_py", "sales_yoy_growth", "orders_py", "orders_yoy_growth"],
        ),
        (dashboard.sales_to_date, ("full_date",), ["sales_mtd", "sales_ytd"]),
    ],
)
def test_periods_without_orders_match_predefined_reports(
    spark, sample_dir, query, by, measures
):
    expected = (
        query(spark, sample_dir).select(*by, *measures).dropna("all", subset=measures)
    )
    result = catalog.evaluate_measures(
        Star.from_folder(spark, sample_dir), measures, Selection(by)
    )
    assert_same_rows(collect_rows(result), collect_rows(expected))


def test_grouping_by_date_role_matches_full_date(awkward_star):
    def evaluate_by_date(date_column):
        selection = Selection((date_column,), {"year": [2017]})
        result = catalog.evaluate_measures(
            awkward_star, [*catalog.TO_DATE_MEASURES, "sales_py"], selection
        )
        return sorted(result.collect())

    assert evaluate_by_date("order_date") == evaluate_by_date("full_date") != []


@pytest.mark.parametrize(
    ("flag", "if_false", "if_true"),
    [
        (RETURN_FLAG, (4, 1, 0.25, 2, 0.5, 4.0), (2, 1, 0.25, 2, 1.0, 4.0)),
        (LATE_FLAG, (4, 1, 1 / 3, 1, 0.25, 3.0), (2, 1, 1.0, 1, 0.5, 1.0)),
    ],
)
def test_measure_flag_condition_overrides_selection(spark, flag, if_false, if_true):
    """One of four non-returned lines and one of two returned lines are late."""
    states = [(False, False)] * 3 + [(False, True), (True, False), (True, True)]
    lines = [
        make_fact_row(n, **dict(zip((RETURN_FLAG, LATE_FLAG), state)))
        for n, state in enumerate(states)
    ]
    measures = ["total_order_items", "late_order_items", "late_delivery_rate"]
    measures += ["return_count", "return_rate", "velocity"]

    def evaluate(selection):
        return sorted(
            catalog.evaluate_measures(
                create_star_schema(spark, lines), measures, selection
            ).collect()
        )

    assert evaluate(Selection((flag,))) == [(False, *if_false), (True, *if_true)]
    assert evaluate(Selection(filters={flag: [False]})) == [if_false]


def test_invalid_requests_raise_descriptive_errors(awkward_star):
    with pytest.raises(ValueError, match="unknown measures: turnover"):
        catalog.evaluate_measures(awkward_star, ["turnover"])
    with pytest.raises(ValueError, match="no attribute colour"):
        catalog.evaluate_measures(awkward_star, ["total_sales"], Selection(("colour",)))
    with pytest.raises(ValueError, match="must be a list"):
        Selection(filters={"market": "Veldmark"})
    with pytest.raises(ValueError, match="date_role"):
        Selection(date_role="delivery_date")
