"""Test column expressions against plain Python on synthetic, often malformed, inputs."""

import random
import re
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from quaymark.functions import arithmetic, parsing
from quaymark.functions.amounts import OPERAND_TYPE, rounded_net_amount
from quaymark.functions.dates import Calendar, python_date_key, key_to_date
from quaymark.functions.labels import title_case, upper_case
from quaymark.quality.profile import row_checks
from quaymark.sources import schemas
from tests.support import create_df, collect_rows

CENT = Decimal("0.01")


def apply(spark, column_fn, values, sql_type="string"):
    """Apply a column function to the values and return the results in input order."""
    df = create_df(spark, {"value": sql_type}, ({"value": value} for value in values))
    return df.select(column_fn("value")).toArrow()[0].to_pylist()


def generate_random_texts(alphabet, count=3000, longest=8):
    rng = random.Random(1)
    lengths = (rng.randint(0, longest) for _ in range(count))
    return ["".join(rng.choices(alphabet, k=length)) for length in lengths]


def test_parse_number_accepts_only_well_formed_decimals(spark):
    def parse_reference(text):
        if (
            not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text)
            or abs(Decimal(text)) >= 10**11
        ):
            return None
        amount = Decimal(text).quantize(CENT, ROUND_HALF_UP)
        return amount if abs(amount) < 10**10 else None

    texts = generate_random_texts("0005599..-+e, \n") + generate_random_texts(
        "09.", longest=16
    )
    texts += [
        "9999999999.994",
        "9999999999.995",
        "0." + "4" * 60,
        "0" * 60 + "1",
        "9" * 60,
        "٣",
    ]
    parsed = apply(
        spark, lambda column: parsing.parse_number(column, "decimal(12,2)"), texts
    )
    assert parsed == [parse_reference(text) for text in texts]


@pytest.mark.parametrize(
    ("parse", "cases"),
    [
        (
            parsing.parse_id,
            {"007": 7, str(2**63 - 1): 2**63 - 1, str(2**63): None, "-1": None},
        ),
        (
            parsing.parse_count,
            {"00": 0, str(2**31): None, "2.0": None, "1\n": None, "": None},
        ),
        (
            parsing.parse_quantity,
            {"-2": -2, str(-(2**31)): -(2**31), "+1": None, None: None},
        ),
        (
            parsing.parse_minute,
            {
                "1/2/2017 9:05": 2017_01_02_0905,
                "1/2/2017 23:59:58": 2017_01_02_2359,
                "1/2/2017 0:00": 2017_01_02_0000,
                "1/2/2017 24:00": 2017_01_02_0000,
                "1/2/2017  9:05": 2017_01_02_0000,
                "1/2/2017": 2017_01_02_0000,
                "2/30/2017 9:05": None,
            },
        ),
        (
            upper_case,
            {" canceled ": "CANCELED", "on hold\t": "ON HOLD\t", "": "", None: None},
        ),
        (
            title_case,
            {
                "d'ÉL-mur": "D'Él-Mur",
                "3D_fit": "3d_Fit",
                " first  CLASS ": "First  Class",
            }
            | {"\xa0same day": "\xa0Same Day", "": "", None: None},
        ),
    ],
)
def test_string_edge_cases(spark, parse, cases):
    assert apply(spark, parse, cases) == list(cases.values())


def test_parse_date_requires_valid_date_prefix(spark):
    def parse_reference(text):
        match = re.match(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", text)
        try:
            return match and date(int(match[3]), int(match[1]), int(match[2]))
        except ValueError:
            return None

    texts = [
        f"{month}/{day}/{year}{suffix}"
        for month in ("0", "1", "02", "12", "13", "001", " 1")
        for day in ("0", "1", "09", "28", "29", "30", "31", "32")
        for year in ("0000", "0001", "1582", "1900", "2016", "2017", "9999", "17")
        for suffix in ("", " 9:05", "5", "/é\n")
    ]
    assert apply(spark, parsing.parse_date, texts) == [
        parse_reference(text) for text in texts
    ]


def test_title_case_capitalises_each_alphanumeric_run(spark):
    def title_case_reference(text):
        runs = ("".join(run) for _, run in groupby(text.strip(" "), str.isalnum))
        return "".join(run[0].upper() + run[1:].lower() for run in runs)

    texts = generate_random_texts("abABéÑ3  '-_\t\n\xa0")
    cleaned = apply(spark, title_case, texts)
    assert cleaned == [title_case_reference(text) for text in texts]
    assert apply(spark, title_case, cleaned) == cleaned


def test_net_amount_is_exact_across_operand_precisions(spark):
    rng = random.Random(2)

    def generate_decimal_string():
        scale = rng.choice([0, 0, 1, 2, 10])
        unscaled = rng.randrange(10 ** (rng.choice([0, 1, 3, 8]) + scale))
        return f"{Decimal(rng.choice([unscaled, -unscaled])).scaleb(-scale):f}"

    cases = [[generate_decimal_string() for _ in range(4)] for _ in range(2000)]
    # Products at the half-cent boundary, where the last decimal places determine the rounding.
    cases += [
        ["0.005", "1.0000000001", "0.0000000001", "0"],
        ["-0.005", "1.0000000001", "0.0000000001", "0"],
        ["0.0000000001", "0.0000000001", "0", "0.005"],
        ["0.0000000001", "-0.0000000001", "0", "0.005"],
        ["9999999999.9999999999", "9999999999.9999999999", "0.9999999999", "0.005"],
    ]
    columns = dict.fromkeys(("price", "quantity", "rate", "discount"), "string")
    df = create_df(spark, columns, (dict(zip(columns, case)) for case in cases))
    price, quantity, rate, discount = (col(name).cast(OPERAND_TYPE) for name in columns)
    amounts_df = df.select(
        rounded_net_amount(price, quantity, rate=rate),
        rounded_net_amount(price, quantity, discount=discount),
    )
    with localcontext(prec=80, rounding=ROUND_HALF_UP):
        for case, result in zip(cases, amounts_df.collect(), strict=True):
            price, quantity, rate, discount = map(Decimal, case)
            exact = (price * quantity * (1 - rate), price * quantity - discount)
            assert list(result) == [amount.quantize(CENT) for amount in exact], case


def test_division_rounding_and_zero_or_null_handling(spark):
    pairs = [(1, 8), (-1, 8), (2, 3), (5, 0), (5, None), (None, 4)]
    df = create_df(
        spark, {"a": "bigint", "b": "bigint"}, ({"a": a, "b": b} for a, b in pairs)
    )
    ratios, quotients, growth_rates = zip(
        *df.select(
            arithmetic.ratio("a", "b"),
            arithmetic.rounded_quotient("a", "b"),
            arithmetic.growth_rate("a", "b"),
        ).collect()
    )
    assert ratios == (0.125, -0.125, 2 / 3, 0, 0, None)
    assert quotients == (
        Decimal("0.13"),
        Decimal("-0.13"),
        Decimal("0.67"),
        None,
        None,
        None,
    )
    assert growth_rates == (-0.875, -1.125, -1 / 3, 0, 0, -1)


def test_calendar_contains_all_dates_and_attributes(spark):
    days = [date(2015, 1, 1) + timedelta(offset) for offset in range(731)]
    assert collect_rows(Calendar(2015, 2016).days(spark)) == [
        {
            "date_key": int(f"{day:%Y%m%d}"),
            "full_date": day,
            "day_of_week": day.isoweekday(),
            "day_name": f"{day:%A}",
            "day_of_month": day.day,
            "week_of_year": day.isocalendar().week,
            "month_num": day.month,
            "month_name": f"{day:%B}",
            "quarter": (day.month + 2) // 3,
            "year": day.year,
            "is_weekend": day.isoweekday() > 5,
        }
        for day in days
    ]


def test_calendar_covers_only_valid_date_keys_in_range(spark):
    keys_df = spark.range(20_140_000, 20_180_000).select(col("id").cast("int"))
    covered_df = keys_df.filter(Calendar(2015, 2016).covers("id")).select(
        "id", key_to_date("id")
    )
    days = [date(2015, 1, 1) + timedelta(offset) for offset in range(731)]
    assert dict(covered_df.collect()) == {python_date_key(day): day for day in days}


def test_calendar_range_extends_by_whole_years():
    assert Calendar().widened(date(2013, 12, 31), None) == Calendar(2013, 2018)
    assert Calendar().widened(date(2016, 5, 5)) == Calendar()


def test_sales_formula_check_is_exact_at_arbitrary_precision(spark):
    rng = random.Random(6)

    def generate_decimal_string():
        digits = ("".join(rng.choices("0459", k=rng.randint(1, 45))) for _ in range(2))
        return rng.choice(["", "-"]) + ".".join(digits)

    def round_to_cents(value):
        return value.quantize(CENT, ROUND_HALF_UP)

    operands = [("0.00499999999999", "1", "0"), ("-0.01", "1", "0.500000000000")]
    operands += [
        (
            generate_decimal_string(),
            str(rng.randrange(10**12)),
            generate_decimal_string(),
        )
        for _ in range(60)
    ]
    columns = (
        "order_item_product_price",
        "order_item_quantity",
        "order_item_discount_rate",
    )
    rows = []
    with localcontext(prec=300):
        for price, quantity, rate in operands:
            amount = round_to_cents(
                Decimal(price) * int(quantity) * (1 - Decimal(rate))
            )
            for sales in (amount, amount + CENT, amount - Decimal("0.0049")):
                rows.append(
                    dict(zip(columns, (price, quantity, rate)), sales=f"{sales:f}")
                )
    (check,) = (
        check for check in row_checks() if check.name == "sales_formula_mismatch"
    )
    actual = create_df(spark, schemas.RAW_SCHEMA, rows).select(check.finding).collect()
    assert [is_mismatch for (is_mismatch,) in actual] == [False, True, False] * len(
        operands
    )
