"""Incrementally ingest new CSV files into a warehouse, with the same result as a full rebuild.

Each batch of files (a delivery) gets a numbered staging folder under the latest rebuild's folder.
It is loaded there and compared with silver before the warehouse is modified. All later steps are
idempotent, so the next call resumes an interrupted batch.
"""

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quaymark.errors import DataCheckError, IncompleteTableError
from quaymark.functions.dates import month_key
from quaymark.layers import gold, silver
from quaymark.layers.star import FACT_TABLE
from quaymark.operators.joins import broadcast_if_small
from quaymark.operators.reshape import value_counts
from quaymark.plans import rebuild, stages
from quaymark.session import run_concurrently
from quaymark.sources import storage
from quaymark.sources.manifest import Manifest
from quaymark.sources.warehouse import MONTH_COLUMN, Warehouse

PREPARED, FINISHED = "prepared", "finished"
# Append-only tables. A batch is appended by moving its staged files into them.
APPEND_TABLES = ("orders_raw", "orders_rejected", "orders_excluded_no_id")

log = logging.getLogger(__name__)


def ingest_new_files(warehouse: Warehouse, source: str) -> list[str]:
    """Load the new files under ``source`` through all layers and return their names.

    Files are identified by their path relative to ``source``, and those already loaded are skipped.
    The job fails if a loaded file's size has changed, or if a row, revenue or key check fails.
    """
    spark = warehouse.spark
    runs_dir = warehouse.folder(rebuild.RUNS_FOLDER)
    run_dir = f"{runs_dir}/{storage.get_max_numbered_entry(spark, runs_dir)}"
    if not storage.exists(spark, f"{run_dir}/{rebuild.STAGES[-1]}"):
        raise IncompleteTableError(
            f"{warehouse.root} has no finished rebuild to add files to"
        )
    last_batch_id = storage.get_max_numbered_entry(spark, run_dir)
    if Manifest.load(spark, f"{run_dir}/{last_batch_id}"):
        _ingest_batch(warehouse, f"{run_dir}/{last_batch_id}")

    source_manifest = Manifest.of_folder(spark, source)
    new_files = dict(source_manifest.files)
    for manifest_dir in (
        run_dir,
        *(f"{run_dir}/{batch_id}" for batch_id in range(1, last_batch_id + 1)),
    ):
        loaded_manifest = Manifest.load(spark, manifest_dir)
        for name in new_files.keys() & (
            loaded_manifest.files if loaded_manifest else ()
        ):
            if new_files.pop(name)[0] != loaded_manifest.files[name][0]:
                raise DataCheckError(
                    f"another file named {name} was loaded from {loaded_manifest.source}"
                )
    if new_files:
        replace(source_manifest, files=new_files).save(
            spark, f"{run_dir}/{last_batch_id + 1}"
        )
        _ingest_batch(warehouse, f"{run_dir}/{last_batch_id + 1}")
    log.info("added %d of %d files", len(new_files), len(source_manifest.files))
    return list(new_files)


def _ingest_batch(warehouse: Warehouse, batch_dir: str) -> None:
    spark = warehouse.spark
    delivery = Warehouse(warehouse.spark, batch_dir)
    entries = storage.list_dir(spark, batch_dir)
    for marker, step in ((PREPARED, _prepare_batch), (FINISHED, _apply_batch)):
        if marker not in entries:
            step(warehouse, delivery)
            storage.touch(spark, f"{batch_dir}/{marker}")


def _prepare_batch(warehouse: Warehouse, delivery: Warehouse) -> None:
    """Stage the batch and deduplicate it against silver, keeping each line's latest version."""
    stages.load_bronze(delivery, Manifest.load(warehouse.spark, delivery.root).paths)
    raw = delivery.read("orders_raw")
    existing = _filter_by_line_ids(warehouse.read("orders_dedup"), raw, "left_semi")
    run_concurrently(
        warehouse.spark,
        lambda: delivery.write(
            "orders_dedup", silver.get_latest_versions(existing.union(raw))
        ),
        lambda: delivery.write(
            "orders_excluded_no_id", silver.get_rows_without_id(raw)
        ),
    )


def _apply_batch(warehouse: Warehouse, delivery: Warehouse) -> None:
    spark = warehouse.spark
    versions = delivery.read("orders_dedup")
    for table in APPEND_TABLES:
        staging_dir = delivery.path(table)
        target_dir = warehouse.path(table)
        for name in storage.list_dir(spark, staging_dir):
            if name.startswith("part-"):
                storage.move(spark, f"{staging_dir}/{name}", f"{target_dir}/{name}")
    incoming = {
        "orders_dedup": versions,
        "orders_clean": delivery.store("orders_clean", silver.clean_versions(versions)),
        "orders_excluded_no_dates": silver.get_undated_versions(versions),
    }
    warehouse.recover(*incoming, FACT_TABLE)

    def upsert_table(table: str) -> None:
        unmatched = _filter_by_line_ids(warehouse.read(table), versions, "left_anti")
        warehouse.replace(table, unmatched.unionByName(incoming[table]))

    raw = warehouse.read("orders_raw")
    run_concurrently(
        spark,
        lambda: stages.log_profile(warehouse, raw),
        lambda: _update_fact(
            warehouse, versions, gold.build_fact(incoming["orders_clean"])
        ),
        *(partial(upsert_table, table) for table in incoming),
    )
    lines = warehouse.read("orders_clean")
    run_concurrently(
        spark,
        lambda: stages.validate_silver(warehouse, raw, lines),
        lambda: stages.build_dimensions(warehouse, lines),
    )
    stages.validate_gold(warehouse, lines)


def _update_fact(
    warehouse: Warehouse, versions: DataFrame, new_rows: DataFrame
) -> None:
    """Overwrite the month partitions that have inserted, updated or deleted fact rows."""
    fact = warehouse.read(FACT_TABLE)
    row_counts = value_counts(
        _filter_by_line_ids(fact.drop(MONTH_COLUMN), versions, "left_semi").union(
            new_rows
        )
    )
    changed_months = row_counts.filter(col("row_count") == 1).select(
        month_key("order_date_key")
    )
    if months := [month for (month,) in changed_months.distinct().collect()]:
        unmatched = _filter_by_line_ids(
            fact.filter(col(MONTH_COLUMN).isin(months)), versions, "left_anti"
        )
        incoming = new_rows.filter(month_key("order_date_key").isin(months))
        warehouse.replace(
            FACT_TABLE,
            gold.cluster_fact(unmatched.drop(MONTH_COLUMN).union(incoming)),
            months,
        )


def _filter_by_line_ids(df: DataFrame, raw: DataFrame, how: str) -> DataFrame:
    """Semi-join or anti-join ``df``, which may be raw or typed, against the line IDs in ``raw``."""
    line_id = silver.cleaned("order_item_id")
    delivered_ids = broadcast_if_small(
        raw.select(line_id.alias("delivered_id")).distinct()
    )
    join_key = (
        line_id
        if dict(df.dtypes)["order_item_id"] == "string"
        else col("order_item_id")
    )
    return df.join(delivered_ids, join_key == col("delivered_id"), how)
