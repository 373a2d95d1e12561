"""Rebuild the whole warehouse from a CSV export, or resume an interrupted rebuild.

Each rebuild has a numbered folder under ``<warehouse>/runs``, where every stage writes a completion
marker once its tables are written and validated. Stages fully overwrite their tables, so they are
safe to rerun after an interruption, and markers from an earlier rebuild never apply to a later one.
The folder also holds a manifest of the input files, so a rebuild cannot resume with different input.
"""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quaymark.errors import DataCheckError
from quaymark.layers.star import STAR_TABLES
from quaymark.plans import stages
from quaymark.plans.publish import DATABASE, publish_warehouse
from quaymark.session import run_concurrently
from quaymark.sources import storage
from quaymark.sources.manifest import Manifest
from quaymark.sources.warehouse import Warehouse

RUNS_FOLDER = "runs"
# Stages in execution order. Stages within a group are independent and run concurrently.
STAGE_GROUPS = (
    ("bronze",),
    ("profile", "silver"),
    ("dimensions", "fact"),
    ("validation",),
)
STAGES = tuple(stage for group in STAGE_GROUPS for stage in group)
ROW_COUNT_TABLES = (
    "orders_raw",
    "data_profiling_log",
    "orders_dedup",
    "orders_clean",
    "orders_excluded_no_dates",
    *STAR_TABLES,
)

log = logging.getLogger(__name__)


def rebuild_warehouse(
    spark: SparkSession,
    source: str,
    location: str,
    resume: bool = False,
    database: str = DATABASE,
) -> DataFrame:
    """Build every layer at ``location`` from the CSV files under ``source`` and publish the views.

    With ``resume``, stages completed by the latest rebuild are skipped; the job fails if the
    source or its files have changed since. Returns the row count of every table.
    """
    warehouse = Warehouse(spark, location)
    run_stages(warehouse, source, resume)
    publish_warehouse(warehouse, database)
    return warehouse.row_counts(*ROW_COUNT_TABLES)


def run_stages(
    warehouse: Warehouse, source: str, resume: bool = False, until: str = STAGES[-1]
) -> list[str]:
    """Run the stages up to and including ``until``, and return the names of those that ran."""
    spark = warehouse.spark
    run_folder = _resolve_run_folder(warehouse, source, resume)
    completed = storage.list_dir(spark, run_folder)
    pending = [
        stage for stage in STAGES[: STAGES.index(until) + 1] if stage not in completed
    ]
    jobs = _build_stage_jobs(warehouse, source)

    def run_stage(stage: str) -> None:
        jobs[stage]()
        storage.touch(spark, f"{run_folder}/{stage}")
        log.info("stage %s is finished", stage)

    for group in STAGE_GROUPS:
        run_concurrently(
            spark, *(partial(run_stage, stage) for stage in group if stage in pending)
        )
    return pending


def _build_stage_jobs(
    warehouse: Warehouse, source: str
) -> dict[str, Callable[[], None]]:
    read_raw = partial(warehouse.read, "orders_raw")
    read_lines = partial(warehouse.read, "orders_clean")
    return {
        "bronze": lambda: stages.load_bronze(warehouse, source),
        "profile": lambda: stages.log_profile(warehouse, read_raw()),
        "silver": lambda: stages.build_silver(warehouse, read_raw()),
        "dimensions": lambda: stages.build_dimensions(warehouse, read_lines()),
        "fact": lambda: stages.build_fact(warehouse, read_lines()),
        "validation": lambda: stages.validate_gold(warehouse, read_lines()),
    }


def _resolve_run_folder(warehouse: Warehouse, source: str, resume: bool) -> str:
    spark = warehouse.spark
    runs_folder = warehouse.folder(RUNS_FOLDER)
    latest_run = storage.get_max_numbered_entry(spark, runs_folder)
    manifest = Manifest.of_folder(spark, source)
    if resume and (
        saved_manifest := Manifest.load(spark, f"{runs_folder}/{latest_run}")
    ):
        if saved_manifest != manifest:
            raise DataCheckError(
                f"the rebuild to resume began with other files: {saved_manifest.source}"
            )
        return f"{runs_folder}/{latest_run}"
    manifest.save(spark, f"{runs_folder}/{latest_run + 1}")
    return f"{runs_folder}/{latest_run + 1}"
