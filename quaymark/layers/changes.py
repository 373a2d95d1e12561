"""Compute incremental changes to the star schema from a feed of new and corrected order lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    count,
    desc,
    equal_null,
    explode,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from quaymark.functions import alias_columns
from quaymark.functions.dates import date_key, month_key
from quaymark.layers import gold, silver
from quaymark.layers.dimensions import CUSTOMER, DIMENSIONS, Dimension
from quaymark.layers.star import Star
from quaymark.operators.joins import broadcast_if_small, lookup_join
from quaymark.operators.ranking import first_per_key, assign_surrogate_keys
from quaymark.operators.reshape import union_by_name


def get_max_surrogate_keys(*dfs: DataFrame) -> dict[str, int]:
    """Return each dimension's maximum surrogate key across the inputs, or 0 if there is none."""
    keys = {dimension.key for dimension in DIMENSIONS}
    keys_df = union_by_name(
        *(df.select(*sorted(keys.intersection(df.columns))) for df in dfs)
    )
    return (
        keys_df.agg(*(zeroifnull(F.max(key)).alias(key) for key in keys_df.columns))
        .first()
        .asDict()
    )


def build_new_members(
    dimension: Dimension, dim_df: DataFrame, lines_df: DataFrame, max_key: int
) -> DataFrame:
    """Build missing dimension members from cleaned lines, with surrogate keys above ``max_key``."""
    natural_key = list(dimension.natural_key)
    existing_keys_df = broadcast_if_small(dim_df.select(*natural_key))
    incoming_df = dimension.members(lines_df.filter(dimension.is_identified()))
    new_members_df = incoming_df.join(existing_keys_df, natural_key, "left_anti")
    return assign_surrogate_keys(
        new_members_df, natural_key, dimension.key, max_key
    ).select(*dim_df.columns)


def build_fact_with_stored_keys(lines_df: DataFrame, star: Star) -> DataFrame:
    """Build fact rows from cleaned lines by looking up surrogate keys in the stored dimensions.

    If a dimension has duplicate natural keys, the lowest surrogate key is used.
    """
    for dimension in DIMENSIONS:
        grouped = star.table(dimension.table).groupBy(*dimension.natural_key)
        lookup_df = grouped.agg(F.min(dimension.key).alias(dimension.key))
        lines_df = lookup_join(
            lines_df, lookup_df, dimension.natural_key, spread_by="order_item_id"
        )
    return gold.select_fact_columns(lines_df)


def classify_line_changes(fact_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return each incoming line's ``merge_action`` and the old and new ``months`` it affects.

    If a line changes month, an interrupted merge can leave it in both partitions; both are listed.
    """
    incoming_df = lines_df.select(
        "order_item_id", month_key(date_key("order_date")).alias("new_month")
    )
    existing_df = fact_df.select(
        "order_item_id", month_key("order_date_key").alias("old_month")
    )
    matched_df = existing_df.join(
        broadcast_if_small(incoming_df), "order_item_id", "left_semi"
    )
    merge_action = when(count("old_month") > 0, "updated").otherwise("inserted")
    months = array_compact(
        array(F.max("new_month"), F.min("old_month"), F.max("old_month"))
    )
    versions = union_by_name(incoming_df, matched_df).groupBy("order_item_id")
    return versions.agg(*alias_columns(merge_action=merge_action, months=months))


def get_affected_months(changes_df: DataFrame) -> list[int]:
    """Return the sorted month partitions (YYYYMM) affected by the changes."""
    return sorted(
        row[0] for row in changes_df.select(explode("months")).distinct().collect()
    )


def get_latest_customer_messages(feed_df: DataFrame) -> DataFrame:
    """Return each customer's latest attributes by ``feed_id``, regardless of line id or dates."""
    messages_df = feed_df.select("feed_id", *map(silver.cleaned, CUSTOMER.attributes))
    identified_df = messages_df.filter(CUSTOMER.is_identified())
    return first_per_key(identified_df, ["customer_id"], [desc("feed_id")])


def upserted_customers(
    dim_df: DataFrame, messages_df: DataFrame, max_key: int
) -> DataFrame:
    """Return the upserted customer dimension, with ``previous_key`` and ``merge_action`` columns.

    ``messages_df`` has one row per customer and overwrites all their attributes, even with nulls.
    New customers get surrogate keys above ``max_key``.
    """
    attributes = struct(
        *(name for name in CUSTOMER.attributes if name != "customer_id")
    )
    incoming_df = messages_df.select("customer_id", attributes.alias("sent"))

    is_changed = isnotnull("sent") & ~equal_null("sent", attributes)
    # Null join keys never match, so those rows bypass the join to avoid partition skew.
    joined_df = dim_df.filter(CUSTOMER.is_identified()).join(
        incoming_df, "customer_id", "left"
    )
    existing_df = union_by_name(
        joined_df, dim_df.filter(~CUSTOMER.is_identified())
    ).select(
        "customer_key",
        "customer_id",
        *alias_columns(
            previous_key="customer_key",
            sent=coalesce("sent", attributes),
            merge_action=when(is_changed, "updated").otherwise("unchanged"),
        ),
    )
    unmatched_df = incoming_df.join(
        broadcast_if_small(dim_df.select("customer_id")), "customer_id", "anti"
    )
    inserted_df = assign_surrogate_keys(
        unmatched_df, ["customer_id"], "customer_key", max_key
    )
    return union_by_name(
        existing_df, inserted_df.withColumn("merge_action", lit("inserted"))
    ).select("customer_key", "previous_key", "customer_id", "sent.*", "merge_action")
