"""Read and write Parquet tables by name, in a plain directory or a layered warehouse."""

import json
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import count_if, lit

from quaymark.errors import IncompleteTableError
from quaymark.operators.reshape import explode_rows, union_by_name
from quaymark.sources import schemas, storage

# Partition column of month-partitioned tables, as YYYYMM.
MONTH_COLUMN = "order_month"
# Marker files that track a staged replacement: staging is complete (this marker lists the months);
# the first staged file has overwritten the old table; the replacement has been applied.
STAGED = "_staged"
DISPLACED = "_displaced"
APPLIED = "_applied"
SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


@dataclass(frozen=True)
class TableSpec:
    """A table's layer, schema and partitioning. Report tables infer their schema from their files."""

    layer: str
    columns: schemas.Columns | None = None
    by_month: bool = False

    @property
    def stored_columns(self) -> schemas.Columns | None:
        return {**self.columns, MONTH_COLUMN: "int"} if self.by_month else self.columns


TABLES = {
    "export_records": TableSpec("landing", schemas.ARCHIVE_SCHEMA),
    "order_feed": TableSpec("landing", schemas.FEED_SCHEMA),
    "orders_raw": TableSpec("bronze", schemas.RAW_SCHEMA),
    "orders_rejected": TableSpec("bronze", schemas.REJECTED_SCHEMA),
    "data_profiling_log": TableSpec("bronze", schemas.PROFILE_LOG_SCHEMA),
    "record_lineage": TableSpec("bronze"),
    "orders_dedup": TableSpec("silver", schemas.RAW_SCHEMA),
    "orders_clean": TableSpec("silver", schemas.CLEAN_SCHEMA),
    "orders_excluded_no_id": TableSpec(
        "silver", {**schemas.VIOLATION_SCHEMA, **schemas.CLEAN_SCHEMA}
    ),
    "orders_excluded_no_dates": TableSpec(
        "silver", {**schemas.VIOLATION_SCHEMA, **schemas.CLEAN_SCHEMA}
    ),
    "reconciliation": TableSpec("silver"),
    "clean_labels": TableSpec("silver"),
    "feed_lines": TableSpec("silver", schemas.CLEAN_FEED_SCHEMA),
    "feed_excluded": TableSpec(
        "silver", {**schemas.VIOLATION_SCHEMA, **schemas.CLEAN_FEED_SCHEMA}
    ),
    "feed_fact_rows": TableSpec("silver", schemas.FACT_SCHEMA),
    "feed_customers": TableSpec("silver"),
    "line_changes": TableSpec("silver"),
    "customer_changes": TableSpec("silver"),
    "line_versions": TableSpec(
        "silver", schemas.columns_of_type("bigint", "order_item_id", "feed_id")
    ),
    "customer_versions": TableSpec(
        "silver", schemas.columns_of_type("bigint", "customer_id", "feed_id")
    ),
    "fact_order_items": TableSpec("gold", schemas.FACT_SCHEMA, by_month=True),
    "dim_customer": TableSpec("gold", schemas.DIM_CUSTOMER_SCHEMA),
    "customer_history": TableSpec("gold"),
    "dim_product": TableSpec("gold", schemas.DIM_PRODUCT_SCHEMA),
    "dim_geography": TableSpec("gold", schemas.DIM_GEOGRAPHY_SCHEMA),
    "dim_shipping_mode": TableSpec("gold", schemas.DIM_SHIPPING_MODE_SCHEMA),
    "dim_date": TableSpec("gold", schemas.DIM_DATE_SCHEMA),
    "validation": TableSpec("gold"),
    "otif_monthly": TableSpec("marts", schemas.OTIF_MONTHLY_SCHEMA, by_month=True),
    "flat_export": TableSpec("marts"),
    "dashboard": TableSpec("marts"),
    "market_sketches": TableSpec("marts"),
    "lateness_model": TableSpec("marts"),
    "lateness_model_error": TableSpec("marts"),
}


def table_path(directory: str, name: str) -> str:
    """Return the path of the named table within a directory."""
    return f"{directory.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read a table from a directory of tables, such as a warehouse layer."""
    path = table_path(directory, name)
    if storage.is_partially_written(spark, path):
        raise IncompleteTableError(f"{path} is half written")
    return _read(spark, path, TABLES[name].columns)


def marked_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates a ``_SUCCESS`` marker regardless of the cluster default."""
    return df.write.option(SUCCESS_MARKER_CONF, "true")


def _read(spark: SparkSession, path: str, columns: schemas.Columns | None) -> DataFrame:
    return (
        spark.read.schema(schemas.to_ddl(columns)) if columns else spark.read
    ).parquet(path)


@dataclass(frozen=True)
class Warehouse:
    """Tables under ``<root>/<layer>/<name>.parquet``. Any Parquet reader can open them."""

    spark: SparkSession
    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared directory."""
        return cls(spark, storage.create_workspace(spark, job))

    def folder(self, name: str) -> str:
        """Return the path of a layer or another directory directly under the root."""
        return f"{self.root.rstrip('/')}/{name}"

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return table_path(self.folder(TABLES[name].layer), name)

    def has(self, name: str) -> bool:
        """Return whether the table exists and was fully written."""
        return storage.is_complete(self.spark, self.path(name))

    def finished_path(self, name: str) -> str:
        """Return the path of a table, raising if it is missing, incomplete or being replaced."""
        if not self.has(name) or self._is_being_replaced(name):
            raise IncompleteTableError(f"{self.path(name)} is missing or half written")
        return self.path(name)

    def read(self, name: str) -> DataFrame:
        """Read a table, raising if it is missing or partially written."""
        return _read(self.spark, self.finished_path(name), TABLES[name].stored_columns)

    def write(self, name: str, df: DataFrame) -> None:
        """Overwrite a table. ``df`` must not read from that table."""
        self._overwrite(name, df)
        if self._is_being_replaced(name):
            storage.touch(self.spark, f"{self._staging(name)}/{APPLIED}")

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back, so the result no longer depends on its inputs."""
        self.write(name, df)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table."""
        self._writer(name, df).save(mode="append")

    def replace(
        self, name: str, df: DataFrame, months: Collection[int] | None = None
    ) -> None:
        """Overwrite a table or selected month partitions. ``df`` may read from that table.

        The rows are staged first. If the job fails while committing them, reads of the table raise
        until ``recover`` completes the commit, so no rows are lost.
        """
        self.recover(name)
        staging_dir = self._staging(name)
        marked_writer(df).parquet(staging_dir, mode="overwrite")
        months_json = json.dumps(None if months is None else sorted(months))
        storage.write_bytes(self.spark, f"{staging_dir}/{STAGED}", months_json.encode())
        self.recover(name)

    def recover(self, *names: str) -> None:
        """Commit any pending staged replacements of the given tables."""
        for name in filter(self._is_being_replaced, names):
            staging_dir = self._staging(name)
            df = _read(self.spark, staging_dir, TABLES[name].stored_columns)
            months = json.loads(
                storage.read_bytes(self.spark, f"{staging_dir}/{STAGED}")
            )
            if not TABLES[name].by_month:
                self._move_in(name)
            elif months is None:
                self._overwrite(name, df)
            else:
                staged_months = {
                    row[MONTH_COLUMN]
                    for row in df.select(MONTH_COLUMN).distinct().collect()
                }
                self._writer(name, df).save(
                    mode="overwrite", partitionOverwriteMode="dynamic"
                )
                for empty_month in set(months) - staged_months:
                    self._write_empty_month(name, df, empty_month)
            storage.touch(self.spark, f"{staging_dir}/{APPLIED}")

    def months(self, name: str) -> list[int]:
        """Return the sorted partition values of a month-partitioned table."""
        partitions = (
            entry.partition("=")
            for entry in storage.list_dir(self.spark, self.path(name))
        )
        return sorted(
            int(value) for column, _, value in partitions if column == MONTH_COLUMN
        )

    def row_counts(self, *names: str) -> DataFrame:
        """Read each table back and return its ``layer``, ``table_name`` and ``row_count``."""
        df = union_by_name(
            *(self.read(name).select(lit(name).alias("source")) for name in names)
        )
        counts = (
            {
                "layer": lit(TABLES[name].layer),
                "table_name": lit(name),
                "row_count": count_if(df.source == name),
            }
            for name in names
        )
        return explode_rows(df, counts)

    def _staging(self, name: str) -> str:
        return table_path(self.folder("staging"), name)

    def _is_being_replaced(self, name: str) -> bool:
        staged_path, applied_path = (
            f"{self._staging(name)}/{marker}" for marker in (STAGED, APPLIED)
        )
        return storage.exists(self.spark, staged_path) and not storage.exists(
            self.spark, applied_path
        )

    def _overwrite(self, name: str, df: DataFrame) -> None:
        self._writer(name, df).save(mode="overwrite", partitionOverwriteMode="static")
        if TABLES[name].by_month and not self.months(name):
            self._write_empty_month(name, df, 0)

    def _move_in(self, name: str) -> None:
        """Overwrite the table with the first staged file, then move the rest without rewriting them."""
        spark = self.spark
        staging_dir = self._staging(name)
        table_dir = self.path(name)
        files = storage.list_dir(spark, staging_dir)
        first_file, *remaining_files = (
            file for file in files if file.startswith("part-")
        )
        if DISPLACED not in files:
            df = _read(spark, f"{staging_dir}/{first_file}", TABLES[name].columns)
            self._writer(name, df).option(SUCCESS_MARKER_CONF, "false").save(
                mode="overwrite"
            )
            storage.touch(spark, f"{staging_dir}/{DISPLACED}")
        for file in remaining_files:
            storage.move(spark, f"{staging_dir}/{file}", f"{table_dir}/{file}")
        storage.touch(spark, f"{table_dir}/_SUCCESS")

    def _write_empty_month(self, name: str, df: DataFrame, month: int) -> None:
        """Overwrite a month partition with a zero-row file, so readers can still infer the schema."""
        empty_df = df.drop(MONTH_COLUMN).filter(lit(False))
        empty_df.write.mode("overwrite").parquet(
            f"{self.path(name)}/{MONTH_COLUMN}={month}"
        )

    def _writer(self, name: str, df: DataFrame) -> DataFrameWriter:
        writer = marked_writer(df).format("parquet").option("path", self.path(name))
        return writer.partitionBy(MONTH_COLUMN) if TABLES[name].by_month else writer
