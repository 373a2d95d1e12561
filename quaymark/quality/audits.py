"""Audits of the raw table: schema, duplicates, invalid values and inconsistencies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    isnotnull,
    isnull,
    lit,
    ltrim,
    posexplode,
    when,
    zeroifnull,
)

from quaymark.errors import DataCheckError
from quaymark.functions import alias_columns
from quaymark.functions.aggregates import rounded_mean
from quaymark.functions.amounts import OPERAND_TYPE, rounded_net_amount
from quaymark.functions.arithmetic import MONEY_TOTAL_TYPE, percentage, rounded_quotient
from quaymark.functions.parsing import (
    DATE_PATTERN,
    NUMBER_PATTERN,
    matches_pattern,
    parse_count,
    parse_date,
    parse_number,
)
from quaymark.operators.median import exact_median
from quaymark.operators.reshape import (
    unpivot_columns,
    explode_rows,
    combine_summaries,
    union_by_name,
    value_counts,
)
from quaymark.sources import csv_export, export_archive, schemas
from quaymark.sources.storage import checkpoint

BUSINESS_KEY = ("order_item_id", "order_id", "customer_id", "order_date", "sales")
EXPECTED_FORMATS = {
    "order_date": DATE_PATTERN,
    "shipping_date": DATE_PATTERN,
    "sales": NUMBER_PATTERN,
    "product_price": NUMBER_PATTERN,
    "order_item_quantity": NUMBER_PATTERN,
}
CATEGORICAL_COLUMNS = (
    "delivery_status",
    "shipping_mode",
    "order_status",
    "customer_segment",
)
LATE_STATUS_PATTERN = r"(?i)\A *late delivery *\z"


def reconcile_export_counts(archive: DataFrame) -> DataFrame:
    """Count the total, loaded, rejected and blank data records in each export file."""
    records = export_archive.get_archived_records(archive)
    headers = archive.filter(archive.record_no == export_archive.HEADER_RECORD_NO)
    is_complete = col("is_full")
    return (
        union_by_name(records, headers.select("file_name"))
        .groupBy("file_name")
        .agg(
            count(is_complete).alias("data_records"),
            count_if(is_complete).alias("loaded_rows"),
            count_if(~is_complete).alias("rejected_records"),
            count_if(is_complete & csv_export.is_null_field("order_id")).alias(
                "blank_rows"
            ),
        )
    )


def require_raw_schema(raw: DataFrame) -> None:
    """Fail unless the column names, order and types match the declared schema."""
    if raw.dtypes != list(schemas.RAW_SCHEMA.items()):
        raise DataCheckError(
            f"the raw table departs from its declared schema: {raw.dtypes}"
        )


def profile_completeness(raw: DataFrame) -> DataFrame:
    """Return each column's ordinal position, data type, null count and blank count."""
    require_raw_schema(raw)
    missing_counts = (
        unpivot_columns(raw, raw.columns)
        .filter(isnull("raw_value") | (ltrim("raw_value") == ""))
        .groupBy("column_name")
        .agg(
            *alias_columns(
                nulls=count_if(isnull("raw_value")), blanks=count("raw_value")
            )
        )
    )
    columns = raw.agg(count("*").alias("total_rows")).select(
        "total_rows", posexplode(lit(raw.columns)).alias("place", "column_name")
    )
    return columns.join(missing_counts, "column_name", "left").select(
        "column_name",
        (columns.place + 1).alias("ordinal_position"),
        lit("string").alias("data_type"),
        "total_rows",
        zeroifnull("nulls").alias("null_count"),
        zeroifnull("blanks").alias("blank_count"),
    )


def find_duplicate_keys(raw: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the duplicate values of a candidate key, compared as raw strings."""
    counts = raw.groupBy(*key_columns).agg(count("*").alias("occurrence_count"))
    return counts.filter(counts.occurrence_count > 1)


def largest_orders(raw: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the orders with the most distinct lines, showing that the grain is the order line."""
    line_counts = raw.groupBy("order_id").agg(
        count_distinct("order_item_id").alias("line_items")
    )
    return line_counts.orderBy(desc("line_items"), asc_nulls_last("order_id")).limit(
        top_n
    )


def find_malformed_values(raw: DataFrame) -> DataFrame:
    """Return each malformed date or number string with its occurrence count."""
    malformed = {
        name: when(~matches_pattern(name, pattern), raw[name])
        for name, pattern in EXPECTED_FORMATS.items()
    }
    return value_counts(
        unpivot_columns(raw.select(*alias_columns(**malformed)), malformed).dropna()
    )


def profile_numeric_ranges(raw: DataFrame) -> DataFrame:
    """Return one row with the sales, quantity and price ranges, and the mean and exact median sale.

    The mean uses decimal arithmetic, and is null if any sale has more than twelve integer digits.
    """
    numbers = raw.select(
        parse_number("sales", "double").alias("sales"),
        parse_number("sales", "decimal(22,10)").alias("exact_sales"),
        parse_number("order_item_quantity", "double").alias("qty"),
        parse_number("order_item_product_price", "double").alias("price"),
    )
    all_fit_decimals = count("exact_sales") == count("sales")
    mean = rounded_quotient(F.sum("exact_sales"), count("sales"))
    ranges = numbers.agg(
        *(F.min(name).alias(f"min_{name}") for name in ("sales", "qty", "price")),
        *(F.max(name).alias(f"max_{name}") for name in ("sales", "qty", "price")),
        when(all_fit_decimals, mean).alias("avg_sales"),
    )
    return combine_summaries(
        ranges, exact_median(numbers.select("sales"), "median_sale")
    ).select(
        "min_sales",
        "max_sales",
        "avg_sales",
        "median_sale",
        "min_qty",
        "max_qty",
        "min_price",
        "max_price",
    )


def count_categorical_values(raw: DataFrame) -> DataFrame:
    """Count each raw value of the main categorical columns, and each market and region pair."""
    null_region = lit(None).cast("string")
    audits = [(name, name, null_region) for name in CATEGORICAL_COLUMNS]
    audits.append(("market_region", "market", "order_region"))
    rows = (
        {"audit_name": lit(name), "raw_value": value, "raw_region": region}
        for name, value, region in audits
    )
    return value_counts(explode_rows(raw, rows))


def shipped_before_ordered(raw: DataFrame) -> DataFrame:
    """Return the rows whose shipping date precedes their order date."""
    days_early = datediff(parse_date("order_date"), parse_date("shipping_date"))
    return raw.filter(days_early > 0).select(
        "order_item_id",
        "order_id",
        "order_date",
        "shipping_date",
        days_early.alias("days_early"),
    )


def compare_risk_label_to_outcome(raw: DataFrame) -> DataFrame:
    """Summarise actual shipping delays for each value of the source's risk label."""
    label_stats = checkpoint(
        raw.select(
            *alias_columns(
                risk_label=parse_count("late_delivery_risk"),
                delay=_shipping_delay_days(),
            )
        )
        .groupBy("risk_label")
        .agg(
            count("delay").alias("row_count"),
            count_if(col("delay") > 0).alias("late_rows"),
            rounded_mean("delay").alias("avg_day_diff"),
        )
        .filter(isnotnull("risk_label") & (col("row_count") > 0))
    )
    valid_row_count = label_stats.agg(F.sum("row_count")).scalar()
    return label_stats.withColumns(
        {
            "pct_actually_late": percentage("late_rows", "row_count"),
            "pct_of_valid_rows": percentage("late_rows", valid_row_count),
        }
    )


def compare_lateness_indicators(raw: DataFrame) -> DataFrame:
    """Count rows per combination of lateness indicators: status, risk label and shipping delay."""
    indicators = alias_columns(
        status_says_late=matches_pattern("delivery_status", LATE_STATUS_PATTERN),
        label_says_late=parse_count("late_delivery_risk") > 0,
        days_say_late=_shipping_delay_days() > 0,
    )
    return value_counts(raw.select(*indicators))


def audit_sales_formulas(raw: DataFrame) -> DataFrame:
    """Compare the reported amounts with each candidate formula, using exact arithmetic."""
    amounts = _parse_amounts(raw)
    differences = {
        "sales_is_gross": amounts.sales
        - rounded_net_amount(amounts.price, amounts.units),
        "sales_is_net": amounts.sales
        - rounded_net_amount(amounts.price, amounts.units, rate=amounts.rate),
        "total_is_net": amounts.total - _expected_line_total(amounts),
    }
    abs_differences = amounts.select(
        *(F.abs(diff).alias(name) for name, diff in differences.items())
    )
    formula_metrics = (
        {
            "formula": lit(name),
            "checked_rows": count(name),
            "mismatch_rows": count_if(col(name) > 0),
            "total_gap": zeroifnull(F.sum(name)).try_cast(MONEY_TOTAL_TYPE),
        }
        for name in differences
    )
    return explode_rows(abs_differences, formula_metrics)


def find_mismatched_totals(raw: DataFrame) -> DataFrame:
    """Return rows whose net amount is not ``price * quantity - discount``, with the difference."""
    amounts = _parse_amounts(raw)
    recomputed = _expected_line_total(amounts)
    return amounts.filter(amounts.total != recomputed).select(
        "order_item_id",
        "order_id",
        amounts.total.alias("reported_total"),
        recomputed.try_cast(MONEY_TOTAL_TYPE).alias("recomputed_total"),
        (amounts.total - recomputed).try_cast(MONEY_TOTAL_TYPE).alias("gap"),
    )


def _parse_amounts(raw: DataFrame) -> DataFrame:
    return raw.select(
        "order_item_id",
        "order_id",
        parse_number("order_item_product_price", OPERAND_TYPE).alias("price"),
        parse_number("order_item_quantity", OPERAND_TYPE).alias("units"),
        parse_number("order_item_discount_rate", OPERAND_TYPE).alias("rate"),
        parse_number("order_item_discount", OPERAND_TYPE).alias("discount"),
        parse_number("sales", MONEY_TOTAL_TYPE).alias("sales"),
        parse_number("order_item_total", MONEY_TOTAL_TYPE).alias("total"),
    )


def _expected_line_total(amounts: DataFrame) -> Column:
    return rounded_net_amount(amounts.price, amounts.units, discount=amounts.discount)


def _shipping_delay_days() -> Column:
    return parse_count("days_for_shipping_real") - parse_count(
        "days_for_shipment_scheduled"
    )
