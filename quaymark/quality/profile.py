"""Data quality checks on the raw table, reported as a queryable log.

To add a check, add a ``ProfileCheck`` to ``row_checks`` or ``build_value_checks``. New checks do
not require an extra scan.
"""

from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    current_timestamp,
    greatest,
    isnull,
    length,
    lit,
    lpad,
    sha2,
    to_json,
    unhex,
    when,
)

from quaymark.functions import built_once
from quaymark.functions.amounts import OPERAND_TYPE, OPERAND_PATTERN, rounded_net_amount
from quaymark.functions.long_numbers import discounted_amount_differs
from quaymark.functions.parsing import (
    DATE_PATTERN,
    DIGITS_PATTERN,
    NUMBER_PATTERN,
    SIGNED_DIGITS_PATTERN,
    matches_pattern,
    parse_date,
    parse_number,
)
from quaymark.operators.reshape import explode_rows, union_by_name
from quaymark.sources.schemas import RAW_SCHEMA

COMPLETENESS = "Completeness"
UNIQUENESS = "Uniqueness"
VALIDITY = "Validity"
CONSISTENCY, ACCURACY = "Consistency", "Accuracy"

# These patterns test well-formed numeric strings without casting, so they work at any precision.
NEGATIVE_PATTERN = r"\A-[0.]*+[1-9]"
ZERO_PATTERN = r"\A0+\z"
AT_LEAST_HALF_CENT_PATTERN = r"\A0*+(?:[1-9]|\.(?:0?[1-9]|00[5-9]))"

# Null checks, as (name in the log, raw column, downstream impact).
EXPECTED_VALUES = (
    ("order_id", "order_id", "Such lines stay, but cannot be told apart as orders."),
    ("customer_id", "order_customer_id", "Such lines get no customer key."),
    ("order_date", "order_date", "A line without this date is quarantined."),
    ("shipping_date", "shipping_date", "A line without this date is quarantined."),
    ("sales", "sales", "Sums skip the gap, so gross sales come out too low."),
    ("quantity", "order_item_quantity", "Units sold and velocity come out too low."),
    (
        "product_price",
        "order_item_product_price",
        "The product is priced from other lines.",
    ),
    (
        "delivery_status",
        "delivery_status",
        "Lateness is taken from the day counts anyway.",
    ),
    (
        "order_zipcode",
        "order_zipcode",
        "For information; zip codes do not reach the clean lines.",
    ),
    (
        "customer_zipcode",
        "customer_zipcode",
        "For information, like the other zip code.",
    ),
)
COUNTED_LABELS = ("delivery_status", "shipping_mode", "order_status")


class ProfileCheck(NamedTuple):
    """A data quality check, with its expression and notes on the downstream impact."""

    name: str
    category: str
    finding: Column
    notes: str


def run_profile_checks(raw: DataFrame) -> DataFrame:
    """Return one row per check. Row checks share one scan and value checks share one shuffle."""
    flags = raw.select(*(check.finding.alias(check.name) for check in row_checks()))
    count_checks = [
        check._replace(finding=count_if(check.name)) for check in row_checks()
    ]
    return union_by_name(
        _to_log_entries(flags, count_checks), _to_log_entries(raw, build_value_checks())
    )


@built_once
def row_checks() -> tuple[ProfileCheck, ...]:
    """Return the checks whose ``finding`` is a row-level predicate. The log counts the matches."""
    quantity_col = "order_item_quantity"
    return (
        *(
            ProfileCheck(f"null_{name}", COMPLETENESS, isnull(column), notes)
            for name, column, notes in EXPECTED_VALUES
        ),
        ProfileCheck(
            "non_numeric_sales",
            VALIDITY,
            ~matches_pattern("sales", NUMBER_PATTERN),
            "The amount becomes null in silver.",
        ),
        ProfileCheck(
            "non_numeric_quantity",
            VALIDITY,
            ~matches_pattern(quantity_col, SIGNED_DIGITS_PATTERN),
            "The quantity becomes null in silver.",
        ),
        ProfileCheck(
            "invalid_order_date_format",
            VALIDITY,
            ~matches_pattern("order_date", DATE_PATTERN),
            "The text does not start with M/D/YYYY and is treated like a missing date.",
        ),
        ProfileCheck(
            "negative_quantity_or_sales",
            VALIDITY,
            (
                matches_pattern(quantity_col, NEGATIVE_PATTERN)
                & matches_pattern(quantity_col, SIGNED_DIGITS_PATTERN)
            )
            | (
                matches_pattern("sales", NEGATIVE_PATTERN)
                & matches_pattern("sales", NUMBER_PATTERN)
            ),
            "These are returns. They stay in the warehouse under a flag.",
        ),
        ProfileCheck(
            "late_delivery_risk_vs_actual_mismatch",
            ACCURACY,
            matches_pattern("late_delivery_risk", ZERO_PATTERN)
            & _is_numerically_greater(
                "days_for_shipping_real", "days_for_shipment_scheduled"
            ),
            "Labelled as safe, yet shipped late. No KPI relies on the label.",
        ),
        ProfileCheck(
            "sales_formula_mismatch",
            ACCURACY,
            _has_discounted_price_mismatch(),
            "The amount is not the discounted price of the units. It is loaded as reported.",
        ),
        ProfileCheck(
            "shipping_before_order_date",
            ACCURACY,
            parse_date("shipping_date") < parse_date("order_date"),
            "One of the two days must be wrong. Both are loaded as reported.",
        ),
        ProfileCheck(
            "sales_column_is_gross_not_net",
            ACCURACY,
            matches_pattern("order_item_discount", AT_LEAST_HALF_CENT_PATTERN)
            & matches_pattern("order_item_discount", NUMBER_PATTERN),
            "Here sales overstates revenue, which is therefore read from order_item_total.",
        ),
    )


def build_value_checks() -> list[ProfileCheck]:
    """Return the checks whose ``finding`` is an aggregate over distinct values."""
    # Compare full rows by SHA-256 hash to avoid shuffling long descriptions.
    row_hash = unhex(sha2(to_json(array(*RAW_SCHEMA)), 256))
    return [
        ProfileCheck(
            "duplicate_order_item_id",
            UNIQUENESS,
            count("*") - count_distinct("order_item_id"),
            "Silver keeps the version with the latest order time.",
        ),
        ProfileCheck(
            "full_row_duplicates",
            UNIQUENESS,
            count("*") - count_distinct(row_hash),
            "Exact copies, usually from a repeated export. Silver keeps one.",
        ),
        *(
            ProfileCheck(
                f"categorical_variants_{column}",
                CONSISTENCY,
                count_distinct(column),
                "Spellings that differ only in case or outer spaces become one in silver.",
            )
            for column in COUNTED_LABELS
        ),
    ]


def _is_numerically_greater(left: str, right: str) -> Column:
    """Test whether ``left`` is numerically greater than ``right``, for any digit string length."""
    width = greatest(length(left), length(right))
    is_greater = lpad(left, width, "0") > lpad(right, width, "0")
    return (
        matches_pattern(left, DIGITS_PATTERN)
        & matches_pattern(right, DIGITS_PATTERN)
        & is_greater
    )


def _has_discounted_price_mismatch() -> Column:
    """Flag rows where sales differs from the discounted price times the quantity.

    The comparison is exact: it uses decimals where the values fit, and otherwise falls back to
    arbitrary-precision arithmetic.
    """
    price_col = "order_item_product_price"
    rate_col = "order_item_discount_rate"
    patterns = {
        "sales": NUMBER_PATTERN,
        price_col: NUMBER_PATTERN,
        "order_item_quantity": DIGITS_PATTERN,
        rate_col: NUMBER_PATTERN,
    }
    expected_amount = rounded_net_amount(
        parse_number(price_col, OPERAND_TYPE, OPERAND_PATTERN),
        parse_number("order_item_quantity", OPERAND_TYPE, DIGITS_PATTERN),
        parse_number(rate_col, OPERAND_TYPE, OPERAND_PATTERN),
    )
    is_well_formed = reduce(
        and_, (matches_pattern(name, pattern) for name, pattern in patterns.items())
    )
    fallback_mismatch = when(
        is_well_formed, discounted_amount_differs(*map(col, patterns))
    )
    return coalesce(
        parse_number("sales", "decimal(38,2)") != expected_amount, fallback_mismatch
    )


def _to_log_entries(df: DataFrame, checks: list[ProfileCheck]) -> DataFrame:
    entries = (
        {
            "check_name": lit(check.name),
            "check_category": lit(check.category),
            "issue_count": check.finding,
            "notes": lit(check.notes),
        }
        for check in checks
    )
    return explode_rows(df, entries).withColumn("checked_on", current_timestamp())
