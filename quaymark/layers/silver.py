"""Silver layer: transform raw text into one typed, standardised and flagged row per order line."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    desc_nulls_last,
    greatest,
    isnull,
    least,
    when,
)

from quaymark.functions import built_once, alias_columns
from quaymark.functions.labels import title_case, upper_case
from quaymark.functions.parsing import (
    parse_count,
    parse_date,
    parse_id,
    parse_minute,
    parse_number,
    parse_quantity,
)
from quaymark.operators.ranking import (
    first_per_key,
    repartition_for_sort,
    split_duplicate_candidates,
    tune_shuffle_partitions,
)
from quaymark.operators.reshape import union_by_name
from quaymark.sources.schemas import (
    CLEAN_SCHEMA,
    MONEY,
    VIOLATION_SCHEMA,
    RATE,
    RAW_SCHEMA,
)

parse_money = partial(parse_number, sql_type=MONEY)
parse_rate = partial(parse_number, sql_type=RATE)

# Maps each typed silver column to its raw source column and parser.
COLUMN_PARSERS = {
    "order_item_id": ("order_item_id", parse_id),
    "order_id": ("order_id", parse_id),
    "customer_id": ("order_customer_id", parse_id),
    "product_id": ("product_card_id", parse_id),
    "category_id": ("category_id", parse_id),
    "department_id": ("department_id", parse_id),
    "order_date": ("order_date", parse_date),
    "shipping_date": ("shipping_date", parse_date),
    "gross_sales": ("sales", parse_money),
    "discount_amount": ("order_item_discount", parse_money),
    "net_sales": ("order_item_total", parse_money),
    "order_quantity": ("order_item_quantity", parse_quantity),
    "product_price": ("order_item_product_price", parse_money),
    "discount_rate": ("order_item_discount_rate", parse_rate),
    "profit_per_order": ("order_profit_per_order", parse_money),
    "days_shipping_actual": ("days_for_shipping_real", parse_count),
    "days_shipping_scheduled": ("days_for_shipment_scheduled", parse_count),
    "late_delivery_risk_flag": ("late_delivery_risk", parse_count),
}
# Label columns to normalise. Other text columns pass through unchanged.
LABEL_NORMALISERS = {
    "delivery_status": title_case,
    "shipping_mode": title_case,
    "order_status": upper_case,
    "customer_segment": title_case,
    "market": title_case,
    "order_region": title_case,
    "product_name": title_case,
    "customer_fname": title_case,
    "customer_lname": title_case,
}
# Order statuses that mark a line as unfulfilled.
CANCELED = "CANCELED"
SUSPECTED_FRAUD = "SUSPECTED_FRAUD"
# These columns are nullable, but a null excludes the line from order, customer or revenue metrics.
CRITICAL_COLUMNS = ("order_id", "customer_id", "net_sales")


@built_once
def cleaned(name: str) -> Column:
    """Return the expression that derives the silver column ``name`` from a raw row."""
    if name in COLUMN_PARSERS:
        source_column, parser = COLUMN_PARSERS[name]
        return parser(source_column).alias(name)
    return (
        LABEL_NORMALISERS[name](name).alias(name)
        if name in LABEL_NORMALISERS
        else col(name)
    )


def has_id() -> Column:
    """Check whether a raw row has a parseable order item id."""
    return cleaned("order_item_id").isNotNull()


def has_dates() -> Column:
    """Check whether a raw row has a parseable order date and shipping date."""
    return cleaned("order_date").isNotNull() & cleaned("shipping_date").isNotNull()


def has_critical_null() -> Column:
    """Check whether any critical column of a silver row is null."""
    return greatest(*(isnull(name) for name in CRITICAL_COLUMNS))


def parse_typed_columns(raw: DataFrame) -> DataFrame:
    """Parse the id, date and numeric columns of every raw row. Malformed values become null."""
    return raw.select(*map(cleaned, COLUMN_PARSERS))


def standardise(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse, normalise and flag raw rows without filtering. ``keep`` lists passthrough columns.

    Amounts stay as reported. Lateness is derived from the shipping day counts, because the source's
    risk label often disagrees with them. The email, password and street columns are dropped.
    """
    delay_days = col("days_shipping_actual") - col("days_shipping_scheduled")
    is_refund = least("order_quantity", "net_sales") < 0
    is_cancelled_or_fraud = col("order_status").isin(CANCELED, SUSPECTED_FRAUD)
    derived_columns = {
        "is_return_or_cancellation": (is_refund | is_cancelled_or_fraud).eqNullSafe(
            True
        ),
        "shipping_delay_days": delay_days,
        "is_late_delivery": (delay_days > 0).eqNullSafe(True),
    }
    base_columns = [name for name in CLEAN_SCHEMA if name not in derived_columns]
    return raw.select(*map(cleaned, base_columns), *keep).select(
        *base_columns, *alias_columns(**derived_columns), *keep
    )


def get_latest_versions(
    raw: DataFrame, then_by: Sequence[str] = (), sift: bool = False
) -> DataFrame:
    """Return the raw row with the latest order time for each parseable order item id.

    Rows with an unparseable order date rank as oldest. Ties are broken on all raw columns, so the
    result is independent of input order. Among exact duplicates, the row with the lowest values in
    the additional ``then_by`` columns is kept.

    Comparing whole rows sorts and shuffles every column, even if the caller selects only a few.
    With ``sift``, ids are counted first so that lines with a single version skip the sort. The
    result is the same, but those lines stay in their input partitions.
    """
    if sift:
        unique_df, candidates_df = split_duplicate_candidates(
            raw, cleaned("order_item_id")
        )
        return union_by_name(
            unique_df.filter(has_id()), get_latest_versions(candidates_df, then_by)
        )
    tune_shuffle_partitions(raw)
    ranking_columns = {
        "line_id": cleaned("order_item_id"),
        "order_time": parse_minute("order_date"),
    }
    versions_df = (
        repartition_for_sort(raw, ranking_columns["line_id"])
        .filter(has_id())
        .withColumns(ranking_columns)
    )
    latest_first = [desc_nulls_last(name) for name in ("order_time", *RAW_SCHEMA)]
    latest_df = first_per_key(
        versions_df, ["line_id"], [*latest_first, *map(asc, then_by)]
    )
    return latest_df.drop(*ranking_columns)


def clean_versions(versions_df: DataFrame) -> DataFrame:
    """Standardise deduplicated raw rows, keeping only those with both dates."""
    return standardise(versions_df.filter(has_dates()))


def build_clean_lines(raw: DataFrame, sift: bool = False) -> DataFrame:
    """Build the silver table. Lines whose latest version lacks a date are left for quarantine."""
    return clean_versions(get_latest_versions(raw, sift=sift))


def get_undated_versions(versions_df: DataFrame) -> DataFrame:
    """Return quarantine records for the rows that ``clean_versions`` drops for a missing date."""
    return _with_quarantine_reason(versions_df.filter(~has_dates()))


def get_rows_without_id(raw: DataFrame) -> DataFrame:
    """Return quarantine records for raw rows without a parseable order item id."""
    return _with_quarantine_reason(raw.filter(~has_id()))


def get_valid_messages(feed: DataFrame) -> DataFrame:
    """Standardise feed messages that have an order item id and both dates, keeping ``feed_id``."""
    return standardise(feed.filter(has_id() & has_dates()), keep=["feed_id"])


def newest_per_line(messages: DataFrame) -> DataFrame:
    """Return the last message sent for each line, regardless of late or duplicate delivery."""
    return first_per_key(messages, ["order_item_id"], [desc("feed_id")])


def get_latest_messages(feed: DataFrame) -> DataFrame:
    """Return the latest valid message for each order line in a feed."""
    return newest_per_line(get_valid_messages(feed))


def get_invalid_messages(feed: DataFrame) -> DataFrame:
    """Return feed messages that lack a valid id or date, with their quarantine reason."""
    return _with_quarantine_reason(
        feed.filter(~(has_id() & has_dates())), keep=["feed_id"]
    )


def without_repeats(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by ``feed_id``. Redelivered messages are identical in every column."""
    return first_per_key(messages, ["feed_id"], [asc("order_item_id")])


def _with_quarantine_reason(
    invalid_df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Standardise invalid rows, adding the quarantine reason and the raw id and date values."""
    violations_df = invalid_df.withColumns(
        {
            "reason": when(has_id(), "no_dates").otherwise("no_id"),
            "raw_order_item_id": col("order_item_id"),
            "raw_order_date": col("order_date"),
            "raw_shipping_date": col("shipping_date"),
        }
    )
    return standardise(violations_df, keep=[*keep, *VIOLATION_SCHEMA])
