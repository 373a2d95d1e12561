"""Build and refresh the data marts derived from the star schema."""

import logging
from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quaymark.layers import changes, gold
from quaymark.layers.star import Star
from quaymark.models import lateness
from quaymark.operators.joins import upsert_rows
from quaymark.reports import markets, slicers
from quaymark.reports.views import FLAT_EXPORT, OTIF
from quaymark.session import run_concurrently
from quaymark.sources.warehouse import MONTH_COLUMN, Warehouse

log = logging.getLogger(__name__)


def write_marts(warehouse: Warehouse) -> DataFrame:
    """Overwrite all marts that BI tools read alongside the star schema and return row counts."""
    star = Star.from_warehouse(warehouse)
    jobs = {
        "flat_export": store_flat_export,
        "dashboard": store_dashboard,
        "market_sketches": store_sketches,
        "otif_monthly": store_otif,
    }
    run_concurrently(
        warehouse.spark, *(partial(job, warehouse, star) for job in jobs.values())
    )
    return warehouse.row_counts(*jobs)


def store_flat_export(warehouse: Warehouse, star: Star) -> DataFrame:
    """Overwrite and return the denormalised order lines table."""
    return warehouse.store("flat_export", FLAT_EXPORT.over(star))


def store_dashboard(warehouse: Warehouse, star: Star) -> DataFrame:
    """Overwrite and return the headline measures for every slicer combination."""
    return warehouse.store("dashboard", slicers.headline_cube(star))


def store_sketches(warehouse: Warehouse, star: Star) -> DataFrame:
    """Overwrite and return the monthly order and customer sketches for each market."""
    return warehouse.store("market_sketches", markets.monthly_sketches(star))


def store_otif(warehouse: Warehouse, star: Star) -> None:
    """Materialise the monthly OTIF view, partitioned by month."""
    warehouse.write("otif_monthly", _compute_monthly_otif(star))


def restate_otif(warehouse: Warehouse, star: Star, months: Collection[int]) -> None:
    """Recompute the given month partitions (YYYYMM) of the OTIF table, reading only their lines.

    A partition is dropped if its month no longer has any lines.
    """
    warehouse.replace(
        "otif_monthly", _compute_monthly_otif(star.ordered_in(months)), months
    )


def refresh_otif(warehouse: Warehouse, star: Star, lines: DataFrame) -> list[int]:
    """Restate OTIF as if the cleaned ``lines`` were upserted, and return the affected months.

    Use this when the star schema is read-only. After ``merge_feed``, call ``restate_otif`` instead.
    """
    months = changes.get_affected_months(
        changes.classify_line_changes(star.fact, lines)
    )
    existing = star.ordered_in(months).fact.drop(MONTH_COLUMN)
    merged = upsert_rows(existing, gold.build_fact(lines), "order_item_id")
    restate_otif(warehouse, star.with_fact(merged), months)
    return months


def forecast_lateness(warehouse: Warehouse, star: Star, year: int) -> DataFrame:
    """Train on the years before ``year``, save the model, and score ``year`` with the saved model.

    The model and baseline errors for that year are written to ``lateness_model_error``.
    """
    train_star = star.ordered_between(star.calendar.first_day, date(year - 1, 12, 31))
    holdout_star = star.ordered_between(date(year, 1, 1), date(year, 12, 31))
    model = warehouse.store(
        "lateness_model", lateness.train(lateness.features(train_star))
    )
    predictions = lateness.score(lateness.features(holdout_star), model)
    metrics = warehouse.store(
        "lateness_model_error", lateness.compute_mean_squared_errors(predictions)
    )
    log.info("lateness model on %d: %s", year, metrics.first().asDict())
    return predictions


def _compute_monthly_otif(star: Star) -> DataFrame:
    return OTIF.over(star).withColumn(
        MONTH_COLUMN, col("year") * 100 + col("month_num")
    )
