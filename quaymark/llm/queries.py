"""Queries that run each operator with default parameters on a full table in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from quaymark.functions import alias_columns
from quaymark.llm import corpus
from quaymark.llm.chat import build_participant_examples
from quaymark.llm.decontamination import decontaminate
from quaymark.llm.deobfuscation import fit_decoder
from quaymark.llm.language import fit_identifier, identify_language
from quaymark.llm.packing import tokenize_and_chunk, assign_chunks_to_sequences
from quaymark.llm.pseudonyms import pseudonymize
from quaymark.llm.quality import fit_log_ratios, score_quality
from quaymark.llm.repeats import remove_repeats
from quaymark.llm.secret_scan import (
    FIXED_PATTERNS,
    SECRET_KINDS,
    get_most_frequent_words,
    scan_secrets,
)
from quaymark.llm.simhash import near_duplicates
from quaymark.llm.toxicity import MAX_EXAMPLES, fit_toxicity, score_toxicity

SECRET_CONFIG_KEY = "spark.quaymark.pseudonyms.secret"
# For demos only: anyone can reverse pseudonyms generated with this key.
DEFAULT_PSEUDONYM_KEY = "quaymark"


def pseudonymized_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document with the key configured in ``SECRET_CONFIG_KEY``."""
    key = spark.conf.get(SECRET_CONFIG_KEY, DEFAULT_PSEUDONYM_KEY)
    return pseudonymize(corpus.read(spark, corpus_dir, "documents"), key).select(
        "doc_id",
        *alias_columns(text="safe_text", n_replaced=size("pseudonyms")),
        "pseudonyms",
        "n_invalid",
    )


def benchmark_overlap(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's benchmark contamination: overlapping words and matched items."""
    docs, benchmark_items = (
        corpus.read(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    return decontaminate(docs, benchmark_items).select(
        "doc_id",
        "n_words",
        "n_hit",
        *alias_columns(
            n_items=size("item_ids").cast("bigint"),
            items_sha256=sha2(concat_ws(",", "item_ids"), 256),
            contaminated=col("n_hit") > 0,
        ),
        "longest_match",
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one of five label folds from training."""
    docs, labels = (
        corpus.read(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    held_out = corpus.assign_fold(5).eqNullSafe(0)
    examples = corpus.sample_labelled_documents(
        docs, labels.filter(~held_out), "toxic", MAX_EXAMPLES
    )
    scored_docs = score_toxicity(docs, fit_toxicity(examples, fit_decoder(docs)))
    predicted = (col("toxicity") >= 0.5).cast("int")
    return scored_docs.select(
        "doc_id",
        *alias_columns(held_out=held_out, score="toxicity", predicted=predicted),
    )


def secret_findings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's secret spans and counts by kind, without exposing the values.

    A fixed pattern's span covers the whole match, so an assignment's span includes the name.
    """
    docs = corpus.read(spark, corpus_dir, "documents")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def to_sortable_span(secret: Column) -> Column:
        span = concat_ws(":", secret.kind, secret.match_start, secret.end)
        rank = array_position(lit(SECRET_KINDS), secret.kind)
        return struct(*alias_columns(start=secret.match_start, rank=rank, span=span))

    def format_spans(secrets: Column) -> Column:
        return concat_ws(",", sort_array(transform(secrets, to_sortable_span))["span"])

    return scan_secrets(docs, get_most_frequent_words(docs)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in FIXED_PATTERNS
        ),
        *alias_columns(
            base_sha256=sha2(format_spans(filter_by_kind(*FIXED_PATTERNS)), 256),
            spans=format_spans(col("secrets")),
            n_guess=size(filter_by_kind("guess")).cast("bigint"),
            most_guess_bits=array_max("secrets.guess_bits"),
        ),
    )


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum ID in its near-duplicate group."""
    groups = near_duplicates(corpus.read(spark, corpus_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def chat_perspectives(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Build a training example from each participant's perspective for every conversation."""
    return build_participant_examples(corpus.read(spark, corpus_dir, "conversations"))


def language_predictions(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    docs = corpus.read(spark, corpus_dir, "documents")
    held_out = corpus.assign_fold(4).eqNullSafe(2)
    return identify_language(docs, fit_identifier(docs.filter(~held_out))).select(
        "doc_id",
        *alias_columns(held_out=held_out, lang_pred="language", score="confidence"),
        "cross_entropy",
        "rejected",
    )


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's text statistics, similarity to the trusted set, and filter flags."""
    docs, labels = (
        corpus.read(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    scored_docs = score_quality(
        docs, fit_log_ratios(corpus.with_trusted_flag(docs, labels), col("trusted"))
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored_docs.select(
        "doc_id", *metric_cols, "base_failed", "kept", "quality_score"
    )


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report the duplicate bytes and spans removed per document, and a digest of the remainder."""
    return remove_repeats(corpus.read(spark, corpus_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        *alias_columns(
            n_removed=col("n_bytes") - length("kept_bytes"),
            n_spans=size("removed").cast("bigint"),
            kept_sha256=sha2("kept_bytes", 256),
        ),
    )


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Build the sequence packing manifest for all documents."""
    return packing_manifest(corpus.read(spark, corpus_dir, "documents"))


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each document chunk's sequence and offset, with a checksum of its token IDs."""
    chunks = tokenize_and_chunk(docs).withColumn("ids_crc32", crc32("ids")).drop("ids")
    return assign_chunks_to_sequences(chunks).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
