"""Build the star schema's fact table and calendar from cleaned order lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, when

from quaymark.functions.dates import Calendar, date_key, month_key
from quaymark.layers.dimensions import DIMENSIONS
from quaymark.layers.star import DATE_KEYS
from quaymark.sources.schemas import FACT_SCHEMA
from quaymark.sources.warehouse import MONTH_COLUMN

# Sort order of the stored fact table. The line id comes last so that even a heavily skewed day is
# split across tasks.
STORAGE_SORT_COLUMNS = (
    MONTH_COLUMN,
    "is_return_or_cancellation",
    "order_date_key",
    "geography_key",
    "order_item_id",
)


def build_covering_calendar(
    lines_df: DataFrame, at_least: Calendar = Calendar()
) -> Calendar:
    """Extend the ``at_least`` calendar by full years to cover both dates of every cleaned line."""
    earliest = least(*DATE_KEYS)
    latest = greatest(*DATE_KEYS)
    return at_least.widened(*lines_df.agg(F.min(earliest), F.max(latest)).first())


def select_fact_columns(keyed_lines_df: DataFrame) -> DataFrame:
    """Add date keys and select the fact columns from lines that have all four surrogate keys."""
    date_keys = {key: date_key(role) for role, key in DATE_KEYS.items()}
    return keyed_lines_df.withColumns(date_keys).select(*FACT_SCHEMA)


def build_fact(lines_df: DataFrame, null_safe: bool = False) -> DataFrame:
    """Build one fact row per cleaned line. There is no join, so no row is dropped or duplicated.

    A line with an incomplete natural key gets a null surrogate key and is excluded from the KPI
    views. With ``null_safe``, it instead references the member with nulls in the same columns.
    """
    keys = {}
    for dimension in DIMENSIONS:
        key = dimension.hashed_key()
        keys[dimension.key] = key if null_safe else when(dimension.is_identified(), key)
    return select_fact_columns(lines_df.withColumns(keys))


def cluster_fact(fact_df: DataFrame) -> DataFrame:
    """Cluster the fact table for writing by month, sorted by return flag, date and geography.

    Month filters prune partitions, and filters on the other columns skip files and row groups
    using Parquet statistics. This serves the same purpose as indexes in a database.
    """
    with_month_df = fact_df.withColumn(MONTH_COLUMN, month_key("order_date_key"))
    return with_month_df.repartitionByRange(*STORAGE_SORT_COLUMNS).sortWithinPartitions(
        *STORAGE_SORT_COLUMNS
    )
