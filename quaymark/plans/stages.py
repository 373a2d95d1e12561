"""Write and validate the bronze, silver and gold layers.

Every check runs against the data that was actually written, and a failed check fails the job.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if

from quaymark.errors import DataCheckError
from quaymark.functions import alias_columns
from quaymark.layers import gold, history, silver
from quaymark.layers.dimensions import DIMENSIONS, Dimension
from quaymark.layers.star import CALENDAR_TABLE, FACT_TABLE, Star
from quaymark.operators.ranking import tune_shuffle_partitions
from quaymark.operators.reshape import combine_summaries
from quaymark.quality import cleaning, integrity, lineage
from quaymark.quality.profile import run_profile_checks
from quaymark.session import run_concurrently
from quaymark.sources import csv_export, export_archive
from quaymark.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def load_bronze(
    warehouse: Warehouse, source: str | list[str], expected_records: int | None = None
) -> None:
    """Load CSV files, or a folder of them, into bronze as is, and quarantine malformed records.

    Fails unless the loaded and rejected counts sum to ``expected_records``, which defaults to the
    number of records in the files. Use ``preview_table`` to inspect a few of the loaded rows.
    """
    spark = warehouse.spark
    with csv_export.data_records(csv_export.read_lines(spark.read, source)) as (
        records,
        source_count,
    ):
        valid_df = csv_export.parse_valid_records(records, keep=[])
        rejected_df = csv_export.get_rejected_records(records)
        loaded_count, rejected_count = run_concurrently(
            spark,
            lambda: warehouse.store("orders_raw", valid_df).count(),
            lambda: warehouse.store("orders_rejected", rejected_df).count(),
        )
    expected_count = source_count if expected_records is None else expected_records
    if loaded_count + rejected_count != expected_count:
        raise DataCheckError(
            f"{loaded_count} loaded and {rejected_count} rejected of {expected_count} records"
        )
    log.info(
        "bronze: %d rows loaded, %d records rejected", loaded_count, rejected_count
    )


def preview_table(
    warehouse: Warehouse, table: str = "orders_raw", rows: int = 5
) -> DataFrame:
    """Return a few rows of a table for inspection after a load."""
    return warehouse.read(table).limit(rows)


def log_profile(warehouse: Warehouse, raw: DataFrame) -> None:
    """Run the standard data quality checks and overwrite the profiling log."""
    tune_shuffle_partitions(raw)
    warehouse.write("data_profiling_log", run_profile_checks(raw))


def build_silver(warehouse: Warehouse, raw: DataFrame) -> None:
    """Write the deduplicated rows, clean lines and both quarantine tables, then reconcile counts.

    The ``reconciliation`` table stores the row counts, and ``clean_labels`` stores the delivery
    statuses and shipping modes that remain after cleaning.
    """
    spark = warehouse.spark
    versions, _ = run_concurrently(
        spark,
        lambda: warehouse.store(
            "orders_dedup", silver.get_latest_versions(raw, sift=True)
        ),
        lambda: warehouse.write(
            "orders_excluded_no_id", silver.get_rows_without_id(raw)
        ),
    )
    lines, _ = run_concurrently(
        spark,
        lambda: warehouse.store("orders_clean", silver.clean_versions(versions)),
        lambda: warehouse.write(
            "orders_excluded_no_dates", silver.get_undated_versions(versions)
        ),
    )
    validate_silver(warehouse, raw, lines)


def validate_silver(warehouse: Warehouse, raw: DataFrame, lines: DataFrame) -> None:
    """Reconcile the stored silver tables with bronze, and list the labels of the clean lines."""
    run_concurrently(
        warehouse.spark,
        lambda: reconcile_silver(warehouse, raw),
        lambda: warehouse.write("clean_labels", cleaning.list_clean_labels(lines)),
    )


def reconcile_silver(warehouse: Warehouse, raw: DataFrame) -> None:
    """Reconcile the row counts of the stored silver tables with bronze, and fail on a mismatch."""
    row_count = count("*")
    line_id = col("order_item_id")
    duplicate_count = count(line_id) - count_distinct(line_id)
    critical_null_count = count_if(silver.has_critical_null())
    line_ids = raw.select(silver.cleaned("order_item_id"))
    counts = combine_summaries(
        line_ids.agg(
            *alias_columns(bronze_rows=row_count, duplicate_rows=duplicate_count)
        ),
        warehouse.read("orders_excluded_no_id").agg(
            *alias_columns(no_id_rows=row_count)
        ),
        warehouse.read("orders_excluded_no_dates").agg(
            *alias_columns(excluded_rows=row_count)
        ),
        warehouse.read("orders_clean").agg(
            *alias_columns(
                silver_rows=row_count, critical_null_rows=critical_null_count
            )
        ),
    )
    summary = warehouse.store("reconciliation", counts).first()
    reconciled_count = (
        summary.no_id_rows
        + summary.duplicate_rows
        + summary.excluded_rows
        + summary.silver_rows
    )
    if summary.bronze_rows != reconciled_count:
        raise DataCheckError(f"silver does not account for bronze: {summary.asDict()}")
    log.info("silver: %s", summary.asDict())


def build_record_lineage(warehouse: Warehouse, archive: DataFrame) -> DataFrame:
    """Overwrite and return the lineage table, checking that each archived record has one outcome."""
    records = export_archive.get_archived_records(archive)
    lineage_df = warehouse.store(
        "record_lineage", lineage.classify_record_outcomes(records)
    )
    counts = lineage_df.agg(count("fate"), count_distinct("record_id"))
    actual_counts, expected_count = run_concurrently(
        warehouse.spark, counts.first, records.count
    )
    if set(actual_counts) != {expected_count}:
        raise DataCheckError(
            f"{actual_counts[0]} fates were given to {actual_counts[1]} of {expected_count} records"
        )
    return lineage_df


def build_customer_history(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Overwrite and return the customer history, checking that validity periods are contiguous."""
    versions = warehouse.store("customer_history", history.customer_versions(lines))
    integrity.require_contiguous_history(versions, "customer_id")
    return versions


def build_dimension(
    warehouse: Warehouse, lines: DataFrame, dimension: Dimension
) -> DataFrame:
    """Write one dimension from clean lines and return it."""
    tune_shuffle_partitions(lines)
    return warehouse.store(dimension.table, dimension.build(lines))


def build_dimensions(warehouse: Warehouse, lines: DataFrame) -> None:
    """Write the calendar and the other four dimensions from clean lines."""
    spark = warehouse.spark
    run_concurrently(
        spark,
        lambda: warehouse.write(
            CALENDAR_TABLE, gold.build_covering_calendar(lines).days(spark)
        ),
        *(
            partial(build_dimension, warehouse, lines, dimension)
            for dimension in DIMENSIONS
        ),
    )


def build_fact(warehouse: Warehouse, lines: DataFrame, null_safe: bool = False) -> None:
    """Write the fact table from clean lines.

    This reads no dimension tables, so it can run concurrently with the dimension builds.
    """
    tune_shuffle_partitions(lines)
    warehouse.write(FACT_TABLE, gold.cluster_fact(gold.build_fact(lines, null_safe)))


def validate_gold(warehouse: Warehouse, lines: DataFrame) -> None:
    """Fail unless the stored star schema has valid keys and reconciles with the clean lines.

    The ``validation`` table stores the metrics, including counts of lines missing a dimension key.
    """
    tune_shuffle_partitions(lines)
    star = Star.from_warehouse(warehouse)
    parity = integrity.compute_parity(lines, star)
    metrics, *_ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.store("validation", parity).first(),
        lambda: integrity.require_valid_keys(star),
        lambda: integrity.require_complete_calendar(star),
    )
    integrity.require_parity(metrics)
    log.info("gold: %s", metrics.asDict())


def build_gold(warehouse: Warehouse, lines: DataFrame, null_safe: bool = False) -> None:
    """Write and validate the whole star schema. See ``gold.build_fact`` for ``null_safe``."""
    run_concurrently(
        warehouse.spark,
        lambda: build_fact(warehouse, lines, null_safe),
        lambda: build_dimensions(warehouse, lines),
    )
    validate_gold(warehouse, lines)


def import_fact(warehouse: Warehouse, fact: DataFrame) -> DataFrame:
    """Copy a fact table into the warehouse's layout, verify the row count and return the copy."""
    imported_fact, expected_count = run_concurrently(
        warehouse.spark,
        lambda: warehouse.store(FACT_TABLE, gold.cluster_fact(fact)),
        fact.count,
    )
    if (imported_count := imported_fact.count()) != expected_count:
        raise DataCheckError(
            f"the copy of the fact has {imported_count} of {expected_count} lines"
        )
    return imported_fact


def import_star(warehouse: Warehouse, star: Star) -> None:
    """Import an existing star schema as the warehouse's gold layer, preserving its keys."""
    tables = {dimension.table: star.table(dimension.table) for dimension in DIMENSIONS}
    tables[CALENDAR_TABLE] = star.calendar.days(warehouse.spark)
    run_concurrently(
        warehouse.spark,
        lambda: import_fact(warehouse, star.fact),
        *(partial(warehouse.write, name, df) for name, df in tables.items()),
    )
