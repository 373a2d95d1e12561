"""Incrementally merge a feed of new and corrected order lines into a stored star schema.

Every step is an upsert by natural key, so a failed merge is safe to rerun. The feed may arrive in
batches: the warehouse tracks the latest message applied per key and skips any older message that
arrives in a later batch.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame

from quaymark.layers import changes, gold, silver
from quaymark.layers.dimensions import CUSTOMER, DIMENSIONS, Dimension
from quaymark.layers.star import CALENDAR_TABLE, FACT_TABLE, Star
from quaymark.operators.joins import lookup_join, upsert_rows
from quaymark.session import run_concurrently
from quaymark.sources.warehouse import MONTH_COLUMN, TABLES, Warehouse

log = logging.getLogger(__name__)


def merge_feed(warehouse: Warehouse, feed: DataFrame) -> list[int]:
    """Merge each line's latest valid version into the fact table; return the rewritten months.

    Invalid messages are deduplicated and appended to ``feed_excluded``.
    """
    latest_messages = _drop_stale_messages(
        warehouse, "line_versions", silver.get_latest_messages(feed)
    )
    invalid_messages = silver.without_repeats(silver.get_invalid_messages(feed))
    if warehouse.has("feed_excluded"):
        invalid_messages = invalid_messages.join(
            warehouse.read("feed_excluded"), "feed_id", "left_anti"
        )
    lines, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.store("feed_lines", latest_messages),
        lambda: warehouse.append("feed_excluded", invalid_messages),
    )
    _record_latest_versions(warehouse, "line_versions", lines)
    return merge_lines(warehouse, lines)


def merge_lines(warehouse: Warehouse, lines: DataFrame) -> list[int]:
    """Upsert clean lines, unique by id, into the fact table; return the rewritten months.

    The ``line_changes`` table records each line's merge action. New dimension members are written
    first, so the fact table never references a member that does not exist yet.
    """
    _recover_customer_dimension(warehouse)
    warehouse.recover(FACT_TABLE)
    star = Star.from_warehouse(warehouse)
    line_changes = changes.classify_line_changes(star.fact, lines)
    months, incoming_rows = run_concurrently(
        warehouse.spark,
        lambda: changes.get_affected_months(
            warehouse.store("line_changes", line_changes)
        ),
        lambda: _build_fact_rows(warehouse, star, lines),
    )
    existing_rows = star.ordered_in(months).fact.drop(MONTH_COLUMN)
    merged = gold.cluster_fact(
        upsert_rows(existing_rows, incoming_rows, "order_item_id")
    )
    warehouse.replace(FACT_TABLE, merged, months)
    log.info("merged lines into the months %s", months)
    return months


def with_merge_action(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Add the last merge's ``merge_action`` to fact rows: inserted, updated or untouched."""
    actions = warehouse.read("line_changes").select("order_item_id", "merge_action")
    return lookup_join(lines, actions, ["order_item_id"]).fillna(
        {"merge_action": "untouched"}
    )


def upsert_customers(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Upsert customers from the feed (SCD Type 1), preserving surrogate keys; return the changes.

    The new dimension is staged in ``customer_changes`` before it overwrites the old one. If the
    overwrite is interrupted, the next run completes it first.
    """
    _recover_customer_dimension(warehouse)
    existing = warehouse.read(CUSTOMER.table)
    keyed_tables = (
        [existing, warehouse.read(FACT_TABLE)]
        if warehouse.has(FACT_TABLE)
        else [existing]
    )
    latest_messages = _drop_stale_messages(
        warehouse, "customer_versions", changes.get_latest_customer_messages(feed)
    )
    messages, max_keys = run_concurrently(
        warehouse.spark,
        lambda: warehouse.store("feed_customers", latest_messages),
        lambda: changes.get_max_surrogate_keys(
            *(table.select(CUSTOMER.key) for table in keyed_tables)
        ),
    )
    upserted = changes.upserted_customers(existing, messages, max_keys[CUSTOMER.key])
    customers, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.store("customer_changes", upserted),
        lambda: _record_latest_versions(warehouse, "customer_versions", messages),
    )
    warehouse.write(CUSTOMER.table, customers.select(*existing.columns))
    return customers


def _recover_customer_dimension(warehouse: Warehouse) -> None:
    """Restore the customer dimension if an upsert failed while overwriting the table."""
    if not warehouse.has(CUSTOMER.table) and warehouse.has("customer_changes"):
        customers = warehouse.read("customer_changes")
        warehouse.write(
            CUSTOMER.table, customers.select(CUSTOMER.key, *CUSTOMER.attributes)
        )


def _drop_stale_messages(
    warehouse: Warehouse, versions_table: str, messages: DataFrame
) -> DataFrame:
    """Drop messages older than the version already applied for the same line or customer."""
    warehouse.recover(versions_table)
    if not warehouse.has(versions_table):
        return messages
    applied = warehouse.read(versions_table)
    join_key = applied.columns[0]
    is_stale = (applied[join_key] == messages[join_key]) & (
        applied.feed_id > messages.feed_id
    )
    return messages.join(applied, is_stale, "left_anti")


def _record_latest_versions(
    warehouse: Warehouse, versions_table: str, messages: DataFrame
) -> None:
    """Record the messages as the latest applied versions, keeping one row per line or customer."""
    applied = messages.select(*TABLES[versions_table].columns)
    if warehouse.has(versions_table):
        warehouse.replace(
            versions_table,
            upsert_rows(warehouse.read(versions_table), applied, applied.columns[0]),
        )
    else:
        warehouse.write(versions_table, applied)


def _build_fact_rows(warehouse: Warehouse, star: Star, lines: DataFrame) -> DataFrame:
    """Append missing dimension members and dates, then look up surrogate keys for clean lines."""
    spark = warehouse.spark
    max_keys = changes.get_max_surrogate_keys(
        star.fact, *(star.table(dim.table) for dim in DIMENSIONS)
    )

    def append_new_members(dimension: Dimension) -> None:
        existing = star.table(dimension.table)
        max_key = max_keys[dimension.key]
        warehouse.append(
            dimension.table,
            changes.build_new_members(dimension, existing, lines, max_key),
        )

    def extend_calendar() -> None:
        calendar = gold.build_covering_calendar(lines, at_least=star.calendar)
        if calendar != star.calendar:
            new_days = calendar.days(spark).filter(~star.calendar.covers("date_key"))
            warehouse.append(CALENDAR_TABLE, new_days)

    run_concurrently(
        spark,
        extend_calendar,
        *(partial(append_new_members, dimension) for dimension in DIMENSIONS)
    )
    return warehouse.store(
        "feed_fact_rows",
        changes.build_fact_with_stored_keys(lines, Star(warehouse.read)),
    )
