"""Helpers for reading, sampling and labelling the tables in a corpus folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, crc32, lit, xxhash64

from quaymark.operators.joins import lookup_join
from quaymark.sources.warehouse import table_path


def read(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark`` or ``conversations``."""
    return spark.read.parquet(table_path(folder, table_name))


def assign_fold(num_folds: int) -> Column:
    """Return a document's fold: the CRC-32 of its id string modulo ``num_folds``, null if no id."""
    return crc32(col("doc_id").cast("string")) % num_folds


def sample_labelled_documents(
    docs_df: DataFrame, labels_df: DataFrame, label_column: str, limit: int
) -> DataFrame:
    """Return the text and label for up to ``limit`` labelled ids, sampled by id hash.

    The limit allows the labels to be broadcast, which avoids shuffling the document text.
    """
    labelled_df = labels_df.select("doc_id", label_column).dropna().distinct()
    sampled_df = labelled_df.orderBy(xxhash64("doc_id"), label_column).limit(limit)
    return docs_df.select("doc_id", "text").join(broadcast(sampled_df), "doc_id")


def with_trusted_flag(docs_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return each document's id and text, with ``trusted`` true if its quality label is 1."""
    trusted_df = labels_df.filter(col("quality") == 1).select(
        "doc_id", lit(True).alias("trusted")
    )
    return lookup_join(
        docs_df.select("doc_id", "text"), trusted_df.distinct(), ["doc_id"]
    )
