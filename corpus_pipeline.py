"""From raw documents to a packed training set: filter, deduplicate, decontaminate, redact, pack.

Each stage takes the previous stage's output and the corpus directory, which holds its auxiliary
tables. All stages but the last preserve the input schema; a stage that modifies the text also
updates ``n_chars``. An empty input passes through every stage and produces no chunks.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

from argparse import ArgumentParser
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length, struct, when

from quaymark.llm import corpus, tasks
from quaymark.llm.decontamination import decontaminate
from quaymark.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    assign_chunks_to_sequences,
)
from quaymark.llm.quality import fit_log_ratios, score_quality
from quaymark.llm.queries import packing_manifest
from quaymark.llm.secret_scan import get_most_frequent_words, scan_secrets
from quaymark.llm.simhash import drop_near_duplicates
from quaymark.session import build_session
from quaymark.sources import storage
from quaymark.sources.warehouse import marked_writer, table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, repetitive, or unlike the trusted documents."""
    labeled_df = corpus.with_trusted_flag(docs, corpus.read(spark, sf_dir, "labels"))
    scored_df = score_quality(
        _wrap_rows(docs), fit_log_ratios(labeled_df, labeled_df.trusted)
    )
    return scored_df.filter("kept").select("document.*")


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate rows and near-duplicates, keeping the lowest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, distance=3)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop mostly contaminated documents. Null text is kept."""
    cleaned_df = decontaminate(
        _wrap_rows(docs), corpus.read(spark, sf_dir, "benchmark")
    )
    return _unwrap_with_text(cleaned_df.filter("kept"), col("clean_text"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. No rows are dropped, and null text stays null."""
    return _unwrap_with_text(
        scan_secrets(_wrap_rows(docs), get_most_frequent_words(docs)),
        col("redacted_text"),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each token a sequence position. Null text yields only the end-of-document token."""
    return packing_manifest(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", remove_benchmark_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus, materializing each result in the shared directory."""
    df = corpus.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        df = tasks.materialize(stage(spark, df, sf_dir), name)
    return df


def write_training_set(spark: SparkSession, sf_dir: str, output_dir: str) -> None:
    """Write each stage's documents to ``output_dir``, followed by the token ``sequences``.

    Tables completed by an earlier run are not recomputed.
    """

    def build_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        return assemble_sequences(assign_chunks_to_sequences(tokenize_and_chunk(docs)))

    df = corpus.read(spark, sf_dir, "documents")
    for name, stage in [*STAGES[:-1], ("sequences", build_sequences)]:
        target_path = table_path(output_dir, name)
        if not storage.is_complete(spark, target_path):
            # Move the table into place only once it is complete, so nothing is ever overwritten.
            staging_path = f"{output_dir}/_{name}-{uuid4().hex}"
            marked_writer(stage(spark, df, sf_dir)).parquet(staging_path)
            storage.move(spark, staging_path, target_path)
        df = spark.read.parquet(target_path)


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the text and nest the row in a struct, avoiding collisions with operator columns."""
    return docs.select("text", struct("*").alias("document"))


def _unwrap_with_text(wrapped_df: DataFrame, text: Column) -> DataFrame:
    document = col("document")
    schema = wrapped_df.schema["document"].dataType
    updated = document.withField("text", text)
    if "n_chars" in schema.names:
        updated = updated.withField(
            "n_chars", length(text).cast(schema["n_chars"].dataType)
        )
    row = when(text != col("text"), updated).otherwise(document)
    return wrapped_df.select(inline(array(row)))


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder, or that of an attempt to resume")
    arguments = parser.parse_args()
    write_training_set(build_session(), arguments.corpus, arguments.output)
