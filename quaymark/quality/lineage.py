"""Record-level lineage for tracing each fact row back to its source export record."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    to_json,
    when,
)

from quaymark.functions import alias_columns
from quaymark.layers import silver
from quaymark.operators.joins import salted_join
from quaymark.operators.reshape import union_by_name
from quaymark.sources import csv_export
from quaymark.sources.schemas import RAW_SCHEMA
from quaymark.sources.storage import checkpoint

SOURCE_COLUMNS = ("record_id", "file_name", "record_no")


def classify_record_outcomes(records: DataFrame) -> DataFrame:
    """Return each record's outcome, its order line id and the record silver kept for that line.

    The outcome (``fate``) is the first match among ``rejected`` (missing fields), ``no_id``,
    ``copy`` (exact duplicate of the kept record), ``superseded``, ``no_dates`` and ``loaded``.
    Records are compared by hash to keep the join narrow, and the join is salted to handle skew
    from heavily duplicated order lines.
    """
    raw = csv_export.parse_valid_records(records, keep=SOURCE_COLUMNS)
    line_id = silver.cleaned("order_item_id")
    row_hash = sha2(to_json(struct(*RAW_SCHEMA)), 256)
    latest_records = silver.get_latest_versions(raw, then_by=["record_id"]).select(
        line_id,
        *alias_columns(
            chosen_record_id="record_id", chosen=row_hash, is_dated=silver.has_dates()
        )
    )
    hashed_records = checkpoint(
        raw.select(*SOURCE_COLUMNS, line_id, row_hash.alias("digest"))
    )
    records_with_id = hashed_records.filter(isnotnull("order_item_id"))
    is_latest = col("record_id") == col("chosen_record_id")
    outcome = (
        when(is_latest, when(col("is_dated"), "loaded").otherwise("no_dates"))
        .when(col("digest") == col("chosen"), "copy")
        .otherwise("superseded")
    )
    versions = salted_join(
        records_with_id,
        latest_records,
        ["order_item_id"],
        "inner",
        spread_by="record_id",
    )
    return union_by_name(
        versions.select(
            *SOURCE_COLUMNS, outcome.alias("fate"), "order_item_id", "chosen_record_id"
        ),
        hashed_records.filter(isnull("order_item_id")).select(
            *SOURCE_COLUMNS, lit("no_id").alias("fate")
        ),
        records.filter(~col("is_full")).select(
            *SOURCE_COLUMNS, lit("rejected").alias("fate")
        ),
    )
