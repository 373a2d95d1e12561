"""Helpers for building test tables and comparing results."""

import re
import uuid
from collections import defaultdict
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quaymark.layers.dimensions import DIMENSIONS, GEOGRAPHY
from quaymark.layers.star import FACT_TABLE, Star
from quaymark.sources import schemas
from quaymark.sources.warehouse import TABLES

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    schemas.MONEY: pa.decimal128(12, 2),
    schemas.RATE: pa.decimal128(5, 4),
}


def create_arrow_table(columns, rows):
    """Create an Arrow table from row dicts, filling missing columns with null."""
    schema = pa.schema(
        [(name, ARROW_TYPES[sql_type]) for name, sql_type in columns.items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def create_df(spark, columns, rows):
    return spark.createDataFrame(create_arrow_table(columns, rows))


def write_table(directory, table_name, rows):
    pq.write_table(
        create_arrow_table(TABLES[table_name].columns, rows),
        Path(directory) / f"{table_name}.parquet",
    )


def raw_row(line_id, **values):
    """Return a valid synthetic raw order line, with `values` overriding the defaults."""
    return {
        "order_item_id": None if line_id is None else str(line_id),
        "order_id": "1",
        "order_customer_id": "1",
        "product_card_id": "1",
        "order_date": "3/5/2017 10:00",
        "shipping_date": "3/7/2017 10:00",
        "days_for_shipping_real": "2",
        "days_for_shipment_scheduled": "4",
        "order_item_quantity": "1",
        "order_item_total": "10",
        "order_status": "COMPLETE",
        "shipping_mode": "Standard Class",
        **dict.fromkeys(GEOGRAPHY.natural_key, "A"),
        **values,
    }


def make_fact_row(line_id, **values):
    """Return an on-time fact row, not returned or cancelled, with `values` as overrides."""
    return {
        "order_item_id": line_id,
        "order_id": line_id,
        **dict.fromkeys(
            ("customer_key", "product_key", "geography_key", "shipping_mode_key"), 1
        ),
        "order_date_key": 20170305,
        "shipping_date_key": 20170307,
        "net_sales": Decimal(10),
        "order_quantity": 1,
        "shipping_delay_days": 0,
        "is_late_delivery": False,
        "is_return_or_cancellation": False,
        **values,
    }


def csv_record(row, quote_all=False):
    """Format a raw row as a CSV record."""

    def format_field(value):
        if value is None:
            return ""
        needs_quotes = quote_all or value == "" or re.search('[",\r\n]', value)
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    return ",".join(format_field(row.get(name)) for name in schemas.RAW_SCHEMA)


def run_sql(directory, statement):
    """Run a DuckDB statement on the Parquet files in a directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(directory).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that two lists of row dicts match in any order, with a small tolerance for floats."""

    def sort_key(row):
        values = (row[name] for name in sorted(row))
        return [repr(round(v, 6) + 0.0 if isinstance(v, float) else v) for v in values]

    def with_float_tolerance(row):
        return {
            name: (
                pytest.approx(value, rel=1e-10, abs=1e-12)
                if isinstance(value, float)
                else value
            )
            for name, value in row.items()
        }

    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert actual_row == expected_row or actual_row == with_float_tolerance(
            expected_row
        ), {
            name: (actual_row.get(name), value)
            for name, value in expected_row.items()
            if actual_row.get(name) != value
        }


def collect_rows(df):
    return df.toArrow().to_pylist()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df, scan_prefix="Scan parquet"):
    """Sum the output rows of matching scan nodes. `df` must already have been collected."""

    def count_in_subtree(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_in_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        if node.nodeName().startswith(scan_prefix):
            return node.metrics().apply("numOutputRows").value()
        children = node.children()
        return sum(count_in_subtree(children.apply(n)) for n in range(children.size()))

    return count_in_subtree(df._jdf.queryExecution().executedPlan())


@contextmanager
def jobs_started(spark):
    """Yield a list that is filled on exit with the IDs of Spark jobs started in the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)


def read_rows(directory, table_name):
    """Read an input table as a list of dicts without using Spark."""
    return pq.read_table(Path(directory) / f"{table_name}.parquet").to_pylist()


def read_denormalized_lines(directory):
    """Read fact rows left-joined to every dimension, with null attributes for unmatched keys."""
    lines = read_rows(directory, FACT_TABLE)
    for dimension in DIMENSIONS:
        members_by_key = {
            row[dimension.key]: row for row in read_rows(directory, dimension.table)
        }
        for line in lines:
            line |= members_by_key.get(
                line[dimension.key], dict.fromkeys(dimension.attributes)
            )
    return lines


def create_star_schema(spark, fact, **dimensions):
    """Create a star schema from lists of dicts. Omitted dimensions get one row with key 1."""
    tables = {FACT_TABLE: fact}
    for dimension in DIMENSIONS:
        tables[dimension.table] = dimensions.get(dimension.entity, [{dimension.key: 1}])
    return Star.from_tables(
        {
            name: create_df(spark, TABLES[name].columns, rows)
            for name, rows in tables.items()
        }
    )


def write_csv(path, rows):
    """Write raw rows to a CSV export file and return its parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [",".join(schemas.RAW_SCHEMA), *map(csv_record, rows)]
    path.write_bytes("".join(f"{record}\n" for record in records).encode("latin-1"))
    return str(path.parent)


def list_data_files(directory):
    """List part files recursively. Names are unique per write, so they identify untouched files."""
    return set(Path(directory).rglob("part-*"))


def group_rows(rows, *columns):
    """Group rows into a dict keyed by the tuple of their values in `columns`."""
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in columns)].append(row)
    return dict(groups)
