"""Publish only the gold layer as a catalog database for BI tools.

Every object is a view over the Parquet path itself. Spark therefore lists the files on each read,
and a rebuild or merge is visible immediately, without a refresh in the reader's session. Granting BI
accounts only this database and the gold folder keeps bronze and silver inaccessible to them.
"""

import logging
import re
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from quaymark.functions import alias_columns
from quaymark.functions.arithmetic import MONEY_TOTAL_TYPE
from quaymark.functions.dates import CALENDAR_ATTRIBUTES, Calendar
from quaymark.layers.dimensions import DIMENSIONS
from quaymark.layers.star import CALENDAR_TABLE, DATE_KEYS, FACT_TABLE, STAR_TABLES
from quaymark.operators.reshape import union_by_name
from quaymark.reports.views import VIEWS, View
from quaymark.session import run_concurrently
from quaymark.sources import storage
from quaymark.sources.warehouse import MONTH_COLUMN, TABLES, Warehouse, table_path

DATABASE = "quaymark_gold"
# Predefined queries publish here so that they never overwrite the views that BI tools read.
TRIAL_DATABASE = "quaymark_trial"
PREVIEW_ROWS = 20
# Calendar columns derived from the month partition column, so filters on them prune partitions.
MONTH_PART_EXPRESSIONS = {
    "year": f"int({MONTH_COLUMN} DIV 100)",
    "month_num": f"{MONTH_COLUMN} % 100",
}
MONTH_LABELS = (
    "market",
    "order_region",
    "shipping_mode",
    "category_name",
    "department_name",
)
MONTH_RANK = "category_rank_by_sales"

log = logging.getLogger(__name__)


def publish_warehouse(warehouse: Warehouse, database: str = DATABASE) -> None:
    """Create or replace catalog views for a warehouse's star schema and the six KPI reports."""
    paths = {name: warehouse.finished_path(name) for name in STAR_TABLES}
    table_queries = {
        name: _build_table_query(warehouse.spark, name, path)
        for name, path in paths.items()
    }
    _create_views(warehouse, table_queries, database)


def publish_folder(warehouse: Warehouse, folder: str, database: str = DATABASE) -> None:
    """Publish a star schema stored in an external folder, without copying it.

    If it has no calendar table, the default calendar is published as a view generated in SQL.
    """
    spark, table_queries = warehouse.spark, {}
    for name in STAR_TABLES:
        path = table_path(folder, name)
        is_stored = name != CALENDAR_TABLE or storage.exists(spark, path)
        table_queries[name] = (
            _build_table_query(spark, name, path)
            if is_stored
            else _build_calendar_query(Calendar())
        )
    _create_views(warehouse, table_queries, database)


def read_monthly_views(
    spark: SparkSession, year: int, month: int, database: str = DATABASE
) -> DataFrame:
    """Read one month from the four monthly views through the catalog, as a BI tool would."""

    def read_month(view: View) -> DataFrame:
        view_df = spark.table(f"{database}.{view.name}")
        volume, kpi = view.headline
        return view_df.filter(
            (view_df.year == year) & (view_df.month_num == month)
        ).select(
            lit(view.name).alias("view_name"),
            *alias_columns(
                volume=volume, kpi_value=view_df[kpi].cast(MONEY_TOTAL_TYPE)
            ),
            *(name for name in (*MONTH_LABELS, MONTH_RANK) if name in view_df.columns),
        )

    combined_df = union_by_name(*(read_month(view) for view in VIEWS if view.headline))
    return combined_df.select(
        "view_name", *MONTH_LABELS, "volume", "kpi_value", MONTH_RANK
    )


def smoke_test_views(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    """Log the first rows of each KPI view, and return the row count of every published object."""
    object_types = dict.fromkeys(STAR_TABLES, "TABLE") | {
        view.name: "VIEW" for view in VIEWS
    }
    sort_orders = {view.name: view.listed_by for view in VIEWS}

    def check_object(name: str) -> DataFrame:
        df = spark.table(f"{database}.{name}")
        if order_by := sort_orders.get(name):
            df = storage.checkpoint(df)
            sorted_df = spark.sql(
                f"SELECT * FROM {{rows}} ORDER BY {order_by}", rows=df
            )
            log.info(
                "%s starts with:\n%s",
                name,
                "\n".join(map(str, sorted_df.take(PREVIEW_ROWS))),
            )
        labels = alias_columns(
            object_name=lit(name), object_type=lit(object_types[name])
        )
        return df.agg(*labels, count("*").alias("row_count"))

    return union_by_name(
        *run_concurrently(
            spark, *(partial(check_object, name) for name in object_types)
        )
    )


def _create_views(
    warehouse: Warehouse, table_queries: Mapping[str, str], database: str
) -> None:
    if not re.fullmatch(r"\w+", database):
        raise ValueError(f"{database!r} is not a plain database name")
    spark = warehouse.spark

    def create_view(name: str, query: str) -> None:
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query}")

    escaped_location = re.sub(
        r"['\\]", r"\\\g<0>", storage.qualify_path(spark, warehouse.folder("catalog"))
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{escaped_location}'")
    report_queries = {
        view.name: view.sql(_build_lines_query(view, database)) for view in VIEWS
    }
    for queries in (table_queries, report_queries):
        run_concurrently(
            spark,
            *(partial(create_view, name, query) for name, query in queries.items()),
        )


def _build_table_query(spark: SparkSession, name: str, path: str) -> str:
    """Build a SELECT of declared columns, plus the fact table's month (derived if unpartitioned)."""
    columns = list(TABLES[name].columns)
    if name == FACT_TABLE:
        is_partitioned = any(
            entry.startswith(f"{MONTH_COLUMN}=")
            for entry in storage.list_dir(spark, path)
        )
        columns.append(
            MONTH_COLUMN
            if is_partitioned
            else f"int(order_date_key DIV 100) AS {MONTH_COLUMN}"
        )
    escaped_path = storage.qualify_path(spark, path).replace("`", "``")
    return f"SELECT {', '.join(columns)} FROM parquet.`{escaped_path}`"


def _build_calendar_query(calendar: Calendar) -> str:
    """Build the SQL equivalent of ``Calendar.days``."""
    return f"""
    SELECT year(day) * 10000 + month(day) * 100 + day(day) AS date_key, day AS full_date,
           weekday(day) + 1 AS day_of_week, date_format(day, 'EEEE') AS day_name,
           day(day) AS day_of_month, weekofyear(day) AS week_of_year, month(day) AS month_num,
           date_format(day, 'MMMM') AS month_name, quarter(day) AS quarter, year(day) AS year,
           weekday(day) >= 5 AS is_weekend
    FROM (SELECT DATE '{calendar.first_day}' + int(id) AS day
          FROM range(0, {calendar.length}, 1, 1))
    """


def _build_lines_query(view: View, database: str) -> str:
    """Build the SQL equivalent of ``Star.lines``, leaving join strategy and skew handling to Spark."""
    columns, joins = ["fact.*"], []
    for role, key in DATE_KEYS.items():
        selected_columns = (
            [f"{role}s.full_date AS {role}"] if role in view.attributes else []
        )
        if role == "order_date":
            date_attributes = (
                name for name in view.attributes if name in CALENDAR_ATTRIBUTES
            )
            selected_columns += [
                f"{MONTH_PART_EXPRESSIONS.get(name, f'{role}s.{name}')} AS {name}"
                for name in date_attributes
            ]
        if selected_columns:
            columns += selected_columns
            joins.append(
                f"JOIN {database}.{CALENDAR_TABLE} {role}s ON {role}s.date_key = {key}"
            )
    for dimension in DIMENSIONS:
        if selected_columns := [
            name for name in view.attributes if name in dimension.attributes
        ]:
            columns += selected_columns
            joins.append(f"JOIN {database}.{dimension.table} USING ({dimension.key})")
    return f"SELECT {', '.join(columns)} FROM {database}.{FACT_TABLE} fact {' '.join(joins)}"
