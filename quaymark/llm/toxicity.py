"""Score documents for toxicity after reversing obfuscation used to evade word filters.

Deobfuscated text is scored by a logistic regression on word and stem features, each scaled by its
naive Bayes log-count ratio (Wang and Manning, "Baselines and Bigrams", 2012). Weights are
non-negative, so benign words cannot offset toxic ones.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    log,
    xxhash64,
    zeroifnull,
)

from quaymark.functions import alias_columns
from quaymark.llm import arrays, tasks
from quaymark.llm.deobfuscation import Decoder

MAX_EXAMPLES = 20_000
STEM_LENGTHS = (3, 4, 5, 7)
# Minimum log-likelihood ratio against the base rate for a feature to be a candidate.
MIN_EVIDENCE = 4.0
# Maximum number of (example, candidate feature) pairs used for training.
MAX_OCCURRENCES = 2_000_000
FITTING_STEPS = 400
LASSO, RIDGE = 0.3, 0.1
# Smoothing term added to the word count when computing feature density.
SHORT_TEXT_LENGTH = 100
# Deobfuscation and hashing use about 100 bytes per character, so use smaller slices than usual.
SLICE_BYTES = 1 << 17


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted model: decoder, feature hashes, weights of shape [signal, feature], and intercept."""

    decoder: Decoder
    features: np.ndarray
    weights: np.ndarray
    intercept: float


def fit_toxicity(
    examples_df: DataFrame,
    decoder: Decoder,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = 5_000,
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` distinct labeled texts, sampled by hash.

    Spark counts the features and selects the ``max_features`` most informative, whose weights are
    then fitted jointly. Rows with a null label are ignored, and a text with both labels counts as
    one example of each class. Without toxic examples, every text scores 0.
    """
    spark = examples_df.sparkSession
    decoder_bc = spark.sparkContext.broadcast(decoder)

    def count_features(texts: pa.Array) -> tasks.ColumnValues:
        rows, hashes, word_counts = _extract_features(decoder_bc.value.restore(texts))
        row_ends = np.cumsum(np.bincount(rows, minlength=len(texts)))
        hashes_by_row = np.split(hashes[np.argsort(rows, kind="stable")], row_ends[:-1])
        return word_counts, *zip(
            *(np.unique(row_hashes, return_counts=True) for row_hashes in hashes_by_row)
        )

    labeled_df = examples_df.filter(isnotnull(label)).select(
        *alias_columns(
            text=tasks.sanitize_text(text), toxic=col(label).cast("int") == 1
        )
    )
    labeled_df = tasks.materialize(
        labeled_df.withColumn("key", xxhash64("text", "toxic")), "examples"
    )
    sample_keys_df = (
        labeled_df.select("key").distinct().orderBy("key").limit(max_examples)
    )
    sample_df = labeled_df.join(
        broadcast(sample_keys_df), "key", "left_semi"
    ).dropDuplicates(["key"])
    schema_ddl = "words bigint, feature array<bigint>, times array<int>"
    feature_counts = tasks.make_text_udf(
        spark, count_features, schema_ddl, SLICE_BYTES
    )("text")
    sample_df = tasks.materialize(
        tasks.with_struct_fields(sample_df, feature_counts).drop("text"), "features"
    )
    sample_table = sample_df.select("key", "toxic", "words").toArrow().sort_by("key")
    keys, is_toxic, word_counts = (column.to_numpy() for column in sample_table.columns)
    if is_toxic.all() or not is_toxic.any():
        constant_log_odds = np.inf if is_toxic.any() else -np.inf
        return ToxicityModel(
            decoder, np.zeros(0, np.int64), np.zeros((2, 0)), constant_log_odds
        )

    occurrences_df = sample_df.select(
        "key", "toxic", inline(arrays_zip("feature", "times"))
    )
    word_odds = word_counts[is_toxic].sum() / max(word_counts[~is_toxic].sum(), 1)
    candidates = _select_features(
        occurrences_df, is_toxic.mean(), word_odds, max_features
    )
    matches = occurrences_df.join(
        broadcast(spark.createDataFrame(candidates)), "feature", "left_semi"
    )
    matches = matches.toArrow().sort_by(
        [("key", "ascending"), ("feature", "ascending")]
    )
    features = candidates["feature"].to_numpy()
    scales = candidates["scale"].to_numpy()
    row_idx = np.searchsorted(keys, matches["key"])
    col_idx = np.searchsorted(features, matches["feature"])
    signals = (
        _presence_and_density(matches["times"].to_numpy(), word_counts[row_idx])
        * scales[col_idx]
    )
    weights, intercept = _fit_logistic(
        row_idx, col_idx, signals, is_toxic, len(features)
    )
    is_nonzero = weights.any(axis=0)
    return ToxicityModel(
        decoder, features[is_nonzero], (weights * scales)[:, is_nonzero], intercept
    )


def score_toxicity(
    docs_df: DataFrame,
    model: ToxicityModel,
    keep_restored: bool = False,
    text: str = "text",
) -> DataFrame:
    """Add a ``toxicity`` probability and, optionally, the deobfuscated ``restored_text``.

    Null or empty texts get the minimum possible score. The score depends only on the text.
    """
    model_bc = docs_df.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> tasks.ColumnValues:
        local_model: ToxicityModel = model_bc.value
        restored = local_model.decoder.restore(texts)
        rows, hashes, word_counts = _extract_features(restored)
        columns = (
            pc.index_in(hashes, pa.array(local_model.features)).fill_null(-1).to_numpy()
        )
        matches = np.stack([rows[columns >= 0], columns[columns >= 0]])
        (row_idx, col_idx), counts = np.unique(matches, axis=1, return_counts=True)
        terms = (
            _presence_and_density(counts, word_counts[row_idx])
            * local_model.weights[:, col_idx]
        ).sum(axis=0)
        scores = _sigmoid(
            local_model.intercept + np.bincount(row_idx, terms, len(texts))
        )
        return [scores, restored] if keep_restored else [scores]

    schema_ddl = (
        "toxicity double, restored_text string" if keep_restored else "toxicity double"
    )
    score_udf = tasks.make_text_udf(
        docs_df.sparkSession, score_batch, schema_ddl, SLICE_BYTES
    )
    return tasks.with_struct_fields(docs_df, score_udf(tasks.sanitize_text(text)))


def _extract_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash of each word (letter run) and stem, and word counts per text."""
    code_points, offsets = arrays.code_points(texts)
    starts, ends = arrays.find_true_runs(arrays.letter_table().take(code_points))
    word_counts = np.diff(np.searchsorted(starts, offsets))
    rows = np.repeat(np.arange(len(texts)), word_counts)
    # A cumulative sum of (position, letter) hashes gives any word prefix's hash by subtraction.
    word_starts = np.repeat(
        np.append(0, starts), np.diff(starts, prepend=0, append=len(code_points))
    )
    positions = (np.arange(len(code_points)) - word_starts).view(np.uint64)
    prefix_sums = np.append(
        0, np.cumsum(arrays.mix64(positions << 32 | code_points).view(np.int64))
    )
    feature_rows = [rows]
    hashes = [~(prefix_sums[ends] - prefix_sums[starts])]
    for length in STEM_LENGTHS:
        long_word_idx = np.flatnonzero(ends - starts >= length)
        feature_rows.append(rows[long_word_idx])
        hashes.append(
            prefix_sums[starts[long_word_idx] + length]
            - prefix_sums[starts[long_word_idx]]
        )
    return np.concatenate(feature_rows), np.concatenate(hashes), word_counts


def _presence_and_density(counts: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """Compute two signals per feature: presence (e.g. for slurs) and density (e.g. for profanity)."""
    return np.stack(
        [
            np.log1p(counts),
            np.sqrt(counts * SHORT_TEXT_LENGTH / (word_counts + SHORT_TEXT_LENGTH)),
        ]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _select_features(
    occurrences_df: DataFrame, base_rate: float, word_odds: float, limit: int
) -> pa.Table:
    """Return the top toxic features by log-likelihood ratio (LLR), with their scale factors."""
    toxic_frequency = F.sum(col("times") * col("toxic").cast("int"))
    log_count_ratio = log(
        (toxic_frequency + 1) / ((F.sum("times") - toxic_frequency) * word_odds + 1)
    )
    counts_df = occurrences_df.groupBy("feature").agg(
        *alias_columns(texts=count("*"), toxic=count_if("toxic"), scale=log_count_ratio)
    )
    num_toxic = counts_df.toxic
    num_texts = counts_df.texts
    num_benign = counts_df.texts - counts_df.toxic
    llr = num_toxic * log(num_toxic / num_texts / base_rate)
    llr += zeroifnull(num_benign * log(num_benign / num_texts / (1 - base_rate)))
    is_informative = (
        (num_toxic > num_texts * base_rate)
        & (counts_df.scale > 0)
        & (llr >= MIN_EVIDENCE)
    )
    top_features = (
        counts_df.filter(is_informative)
        .orderBy(llr.desc(), "feature")
        .limit(limit)
        .toArrow()
    )
    return top_features.filter(
        np.cumsum(top_features["texts"]) <= MAX_OCCURRENCES
    ).sort_by("feature")


def _fit_logistic(
    row_idx: np.ndarray,
    col_idx: np.ndarray,
    signals: np.ndarray,
    labels: np.ndarray,
    num_features: int,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and an unconstrained intercept by accelerated projected gradient."""
    num_examples = len(labels)
    num_params = len(signals) * num_features + 1
    rows = np.concatenate([row_idx, row_idx, np.arange(num_examples)])
    columns = np.concatenate(
        [col_idx, col_idx + num_features, np.full(num_examples, num_params - 1)]
    )
    values = np.append(signals, np.ones(num_examples))
    is_weight = np.arange(num_params) < num_params - 1
    curvature = (
        np.bincount(columns, values * np.bincount(rows, values)[rows]) / 4 + RIDGE
    )

    params = lookahead = np.where(is_weight, 0, np.log(labels.sum() / (~labels).sum()))
    for step in range(FITTING_STEPS):
        errors = _sigmoid(np.bincount(rows, values * lookahead[columns])) - labels
        gradient = np.bincount(columns, values * errors[rows]) + is_weight * (
            LASSO + RIDGE * lookahead
        )
        next_params = np.maximum(
            lookahead - gradient / curvature, np.where(is_weight, 0, -np.inf)
        )
        params, lookahead = next_params, next_params + step / (step + 3) * (
            next_params - params
        )
    return params[:-1].reshape(len(signals), num_features), params[-1]
