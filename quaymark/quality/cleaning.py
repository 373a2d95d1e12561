"""Report how cleaning affects the raw table's row counts, revenue and labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    trunc,
    when,
    zeroifnull,
)

from quaymark.functions import alias_columns
from quaymark.functions.arithmetic import MONEY_TOTAL_TYPE
from quaymark.layers.silver import (
    CRITICAL_COLUMNS,
    LABEL_NORMALISERS,
    cleaned,
    has_critical_null,
    has_dates,
    has_id,
    get_latest_versions,
)
from quaymark.operators.reshape import (
    unpivot_columns,
    combine_summaries,
    union_by_name,
    value_counts,
)


def reconcile_row_counts(raw: DataFrame) -> DataFrame:
    """Return a one-row summary of raw row counts by cleaning outcome, without writing any table."""
    bronze_counts = raw.agg(
        *alias_columns(bronze_rows=count("*"), no_id_rows=count_if(~has_id()))
    )
    is_dated = col("is_dated")
    silver_counts = (
        get_latest_versions(raw, sift=True)
        .select(has_dates().alias("is_dated"), *map(cleaned, CRITICAL_COLUMNS))
        .agg(
            count_if(~is_dated).alias("excluded_rows"),
            count_if(is_dated).alias("silver_rows"),
            count_if(is_dated & has_critical_null()).alias("critical_null_rows"),
        )
    )
    counts = combine_summaries(bronze_counts, silver_counts)
    duplicate_count = (
        counts.bronze_rows
        - counts.no_id_rows
        - counts.excluded_rows
        - counts.silver_rows
    )
    return counts.select(
        *bronze_counts.columns,
        duplicate_count.alias("duplicate_rows"),
        *silver_counts.columns
    )


def reconcile_revenue(raw: DataFrame) -> DataFrame:
    """Reconcile bronze and silver net sales per order month, splitting the difference by cause.

    Each row is grouped by its own order date; rows without a parseable date get a null month.
    """
    month = trunc(cleaned("order_date"), "month").alias("month")
    sales = cleaned("net_sales")
    bronze_df = raw.select(
        month, *alias_columns(bronze=sales, no_id=when(~has_id(), sales))
    )
    versions = get_latest_versions(raw, sift=True)
    latest_df = versions.select(
        month, *alias_columns(latest=sales, silver=when(has_dates(), sales))
    )
    bronze_sales, no_id_sales, latest_sales, silver_sales = (
        zeroifnull(F.sum(name)) for name in ("bronze", "no_id", "latest", "silver")
    )
    amounts = {
        "bronze_sales": bronze_sales,
        "no_id_sales": no_id_sales,
        "duplicate_sales": bronze_sales - no_id_sales - latest_sales,
        "excluded_sales": latest_sales - silver_sales,
        "silver_sales": silver_sales,
    }
    by_month = union_by_name(bronze_df, latest_df).groupBy("month")
    return by_month.agg(
        *(amount.cast(MONEY_TOTAL_TYPE).alias(name) for name, amount in amounts.items())
    )


def get_label_mappings(raw: DataFrame) -> DataFrame:
    """Map raw labels to their normalised values, normalising each distinct value only once."""
    label_counts = value_counts(unpivot_columns(raw, LABEL_NORMALISERS).dropna())
    source_column = label_counts.column_name
    rules = (
        when(source_column == name, normalise("raw_value"))
        for name, normalise in LABEL_NORMALISERS.items()
    )
    clean_value = coalesce(*rules).alias("clean_value")
    return label_counts.select("column_name", "raw_value", clean_value, "row_count")


def list_clean_labels(lines: DataFrame) -> DataFrame:
    """Count the delivery statuses and shipping modes of clean lines to reveal remaining variants."""
    return value_counts(
        unpivot_columns(lines, ["delivery_status", "shipping_mode"], "clean_value")
    )
