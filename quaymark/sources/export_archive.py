"""Read and restore the CSV export archive, a table with one row per record of every file."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    concat,
    decode,
    encode,
    floor,
    lit,
    ntile,
    replace,
    row_number,
    url_encode,
    when,
)

from quaymark.operators.joins import lookup_join
from quaymark.operators.ranking import tune_shuffle_partitions
from quaymark.sources import csv_export, schemas, storage
from quaymark.sources.csv_export import ENCODING, EXPORT_FOLDER

HEADER_RECORD_NO = 1
RECORDS_PER_FILE = 100_000


def get_archived_records(archive: DataFrame) -> DataFrame:
    """Return non-header records in the CSV reader's format, with their record IDs and numbers."""
    records = archive.filter(col("record_no") != HEADER_RECORD_NO)
    decoded = records.withColumn("record", decode("record_bytes", ENCODING))
    return csv_export.classify_records(decoded.drop("record_bytes"))


def restore_batches(archive: DataFrame, output_dir: str, num_batches: int) -> list[str]:
    """Restore exports in name order into batch folders with roughly equal numbers of exports."""
    batch_no = ntile(num_batches).over(Window.orderBy("file_name"))
    file_batches = (
        archive.select("file_name").distinct().withColumn("delivery", batch_no)
    )
    batched_records = lookup_join(
        archive, file_batches, ["file_name"], spread_by="record_id"
    )
    restore_files(batched_records, output_dir, subfolders=["delivery"])
    batch_dirs = [
        f"{output_dir}/delivery={number}" for number in range(1, num_batches + 1)
    ]
    for batch_dir in batch_dirs:
        storage.touch(archive.sparkSession, f"{batch_dir}/_delivered")
    return batch_dirs


def restore_files(
    archive: DataFrame,
    output_dir: str,
    subfolders: Sequence[str] = (),
    records_per_volume: int = RECORDS_PER_FILE,
) -> None:
    """Write the archived exports to a new folder as CSV files, preserving record order.

    A large export is split into volumes, each with a header, so no single task writes all of it.
    A record with malformed quoting would merge with adjacent records, so it is written as one
    quoted field, which the load then rejects individually. ``subfolders`` lists additional columns
    of ``archive`` to partition the output by.
    """
    tune_shuffle_partitions(archive)
    text = decode("record_bytes", ENCODING)
    quote = lit('"')
    quoted_record = encode(
        concat(quote, replace(text, quote, lit('""')), quote), ENCODING
    )
    is_well_formed = text.rlike(csv_export.WELL_FORMED_RECORD)
    records = archive.select(
        *subfolders,
        url_encode("file_name").alias(EXPORT_FOLDER),
        floor(col("record_no") / records_per_volume).alias("volume"),
        "record_no",
        (col("record_no") != HEADER_RECORD_NO).alias("is_data"),
        when(is_well_formed, col("record_bytes"))
        .otherwise(quoted_record)
        .alias("bytes"),
    )

    partition_cols = [*subfolders, EXPORT_FOLDER, "volume"]
    volume_window = Window.partitionBy(*partition_cols).orderBy("is_data", "record_no")
    is_first = col("is_first")
    is_data = col("is_data")
    schema_header = lit(f"{','.join(schemas.RAW_SCHEMA)}\n".encode())
    record_with_header = concat(schema_header, records.bytes)
    content = when(is_first & is_data, record_with_header).otherwise(records.bytes)
    (
        records.withColumn("is_first", row_number().over(volume_window) == 1)
        .filter(is_first | is_data)
        .sortWithinPartitions(*partition_cols, "is_data", "record_no")
        .select(*partition_cols, content.cast("string").alias("value"))
        .write.partitionBy(*partition_cols)
        .text(output_dir, compression="none", lineSep="\n")
    )
