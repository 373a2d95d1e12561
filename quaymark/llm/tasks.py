"""Helpers for running vectorized Arrow and NumPy code in Spark tasks with bounded memory."""

import io
import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    from_json,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    substring,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quaymark.functions import ColumnOrName, as_column
from quaymark.llm.arrays import chunk_boundaries_by_weight, find_run_starts
from quaymark.session import session_settings
from quaymark.sources import storage

SLICE_BYTES = 1 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
PACKAGE_ARCHIVE = "quaymark-code.zip"
# Shuffle files are not read again once a table is written, so clean them up to free disk space.
SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Batches = Iterable[pa.RecordBatch]
# Columnar data: one list, NumPy array or Arrow array per column.
ColumnValues = Sequence[Sequence]

_ship_package_lock = Lock()


def sanitize_text(column: ColumnOrName) -> Column:
    """Cast a column to a valid UTF-8 string, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(as_column(column).cast("string"), lit("")))


def array_literal(values: Sequence[int]) -> Column:
    """Build a large integer array as a single constant, avoiding one expression per element."""
    return from_json(lit(json.dumps(list(values))), "array<int>")


def digest(content: Column) -> Column:
    """Return a SHA-256 hash truncated to 128 bits, which is cheaper to shuffle than the text."""
    return unhex(substring(sha2(content, 256), 1, 32))


def document_key(doc_id: str, text: str) -> Column:
    """Hash the text into a key, salted with the document ID to spread duplicates across keys."""
    return digest(concat_ws(":", F.hash(doc_id), sanitize_text(text)))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns of the same name.

    The struct is wrapped in ``explode`` so that filter pushdown cannot evaluate it twice.
    """
    temp_name = unique_column_name(df, "result")
    struct_df = df.withColumn(temp_name, explode(array(struct_col)))
    fields = struct_df.schema[temp_name].dataType.names
    return struct_df.drop(*fields).select("*", f"{temp_name}.*").drop(temp_name)


def make_text_udf(
    spark: SparkSession,
    func: Callable[..., ColumnValues],
    schema_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Wrap ``func`` as a struct-returning UDF. It receives Arrow arrays, the text column first."""
    _prepare_session(spark)
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def process_slices(inputs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(
            map(pa.RecordBatch.from_struct_array, inputs), "text", slice_bytes
        ):
            yield _to_record_batch(func(*batch.columns), arrow_schema).to_struct_array()

    return lambda text, *extra_cols: process_slices(
        struct(as_column(text).alias("text"), *extra_cols)
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[ColumnValues]], schema_ddl: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields column values instead of record batches."""
    _prepare_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        return (_to_record_batch(values, arrow_schema) for values in func(batches))

    return df.mapInArrow(process_partition, spark_schema)


def sum_count_vectors(
    df: DataFrame,
    count_func: Callable[[Batches], Iterable[np.ndarray]],
    vector_size: int,
) -> np.ndarray:
    """Sum count vectors of length ``vector_size``, pre-aggregating per task before the shuffle."""

    def aggregate_partition(batches: Batches) -> Iterator[ColumnValues]:
        counts = sum(count_func(batches), np.zeros(vector_size, np.int64))
        yield np.flatnonzero(counts), counts[counts != 0]

    partial_counts_df = map_batches(df, aggregate_partition, "cell bigint, n bigint")
    sparse_totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    )
    totals = np.zeros(vector_size, np.int64)
    totals[sparse_totals["cell"].to_numpy()] = sparse_totals["n"].to_numpy()
    return totals


def collect_most_frequent(counts_df: DataFrame, key: str, limit: int) -> pa.Table:
    """Collect the top ``limit`` rows of a materialized table by ``n``, breaking ties by ``key``."""
    # Filter by the cutoff count first so that not every partition emits ``limit`` candidates.
    preceding_rows = F.sum("count").over(Window.orderBy(desc("n"))) - col("count")
    histogram_df = counts_df.groupBy("n").count().withColumn("ahead", preceding_rows)
    min_count = histogram_df.where(col("ahead") < limit).agg(F.min("n")).first()[0]
    return (
        counts_df.where(col("n") >= lit(min_count))
        .orderBy(desc("n"), key)
        .limit(limit)
        .toArrow()
    )


def slice_batches(
    batches: Batches, column: str, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices holding at most ``slice_bytes`` of ``column``, plus one row."""
    for batch in batches:
        row_sizes = pc.binary_length(batch[column]).to_numpy() + 1
        for start, end in pairwise(chunk_boundaries_by_weight(row_sizes, slice_bytes)):
            yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()


def align_batches_to_groups(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``key`` so that no group spans batches. Group size must be bounded."""
    pending = None
    for batch in batches:
        if not batch.num_rows:
            continue
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        last_group_start = find_run_starts(combined[key].to_numpy())[-1]
        if last_group_start:
            yield combined.slice(0, last_group_start)
        pending = combined.slice(last_group_start)
    if pending is not None:
        yield pending


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to shared storage as Parquet and read it back to avoid recomputation."""
    spark = df.sparkSession
    path = storage.create_workspace(spark, purpose)
    with session_settings(spark, SHUFFLE_CLEANUP_CONFIG):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def _prepare_session(spark: SparkSession) -> None:
    """Ship the package and cap the Arrow batch size for long texts, unless a cap is already set."""
    _ship_package(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


def _ship_package(spark: SparkSession) -> None:
    """Distribute this package as a zip so that executors can import it without installing it."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _ship_package_lock:
        is_shipped = any(path.endswith(PACKAGE_ARCHIVE) for path in sc.listFiles)
        if is_shipped or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        path = f"{storage.create_workspace(spark, 'code')}/{PACKAGE_ARCHIVE}"
        storage.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(storage.qualify_path(spark, path))


def _to_record_batch(values: ColumnValues, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(values, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)
