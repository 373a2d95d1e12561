"""Identify a text's language by selecting the character model with the lowest cross-entropy."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    col,
    count,
    isnotnull,
    lit,
    log2,
    percentile_approx,
    pmod,
    xxhash64,
)

from quaymark.functions import alias_columns
from quaymark.llm import tasks
from quaymark.llm.kneser_ney import CharacterModels, count_ngrams, estimate_models

UNDETERMINED = "und"
CALIBRATION_FOLDS = 10
# Band edges, in characters. Entropy varies more for short texts, so thresholds are set per band.
LENGTH_BANDS = (64, 256, 1024)
# Candidate log-likelihood scale factors for temperature scaling.
INVERSE_TEMPERATURES = [0.5**exponent for exponent in range(10)]


@dataclass(frozen=True)
class LanguageIdentifier:
    """Models, maximum accepted entropies by [language, length band], and inverse temperature."""

    models: CharacterModels
    limits: np.ndarray
    sharpness: float


def fit_identifier(
    labelled_docs: DataFrame,
    rejection_rate: float = 0.01,
    max_ngrams: int = 4_000_000,
    text: str = "text",
    language: str = "lang",
) -> LanguageIdentifier:
    """Fit one model per language on all rows with a non-null label, without deduplicating.

    A tenth of the texts is held out, split by hash so that duplicates stay together, and scored by
    models trained on the rest. The scores calibrate the inverse temperature for confidences and
    the entropy thresholds that reject ``rejection_rate`` of each language's texts. A language with
    too few held-out texts rejects nothing. The final models are trained on all texts.
    """
    sanitized_text = tasks.sanitize_text(text)
    is_holdout = pmod(xxhash64(sanitized_text), lit(CALIBRATION_FOLDS)) == 0
    texts = labelled_docs.filter(isnotnull(language)).select(
        *alias_columns(
            language=col(language).cast("string"), fold=is_holdout, text=sanitized_text
        )
    )
    counts = tasks.materialize(count_ngrams(texts), "ngram-counts")
    models = estimate_models(counts, max_ngrams)
    calibration_models = estimate_models(counts.filter("NOT fold"), max_ngrams)
    scored = tasks.materialize(
        _compute_label_entropies(texts.filter("fold"), calibration_models),
        "calibration",
    )

    languages = list(models.tables)
    thresholds = np.full((len(languages), len(LENGTH_BANDS) + 1), np.inf)
    band = sum((col("size") >= edge).cast("int") for edge in LENGTH_BANDS)
    quantiles = (
        scored.withColumn("band", band)
        .rollup("language", "band")
        .agg(
            *alias_columns(
                limit=percentile_approx("own", 1 - rejection_rate), texts=count("*")
            )
        )
        .filter(isnotnull("language") & (col("texts") * rejection_rate >= 1))
    )
    # Apply each language's overall threshold first, as a fallback for bands with too few texts.
    for row in sorted(quantiles.collect(), key=lambda row: row.band is not None):
        bands = slice(None) if row.band is None else row.band
        thresholds[languages.index(row.language), bands] = row.limit
    losses = scored.agg(
        *(F.sum(_log_loss(candidate)) for candidate in INVERSE_TEMPERATURES)
    ).first()
    inverse_temperature = INVERSE_TEMPERATURES[
        np.argmin([loss or 0 for loss in losses])
    ]
    return LanguageIdentifier(models, thresholds, inverse_temperature)


def identify_language(
    docs: DataFrame, identifier: LanguageIdentifier, text: str = "text"
) -> DataFrame:
    """Add the predicted ``language``, its ``cross_entropy``, ``confidence`` and ``rejected``.

    ``confidence`` is the language's probability among the trained languages. ``rejected`` is true
    when even the best match exceeds its entropy threshold, as is typical of unseen languages. Ties
    are broken by language name. Null texts and texts with no letters are labelled ``und`` and
    rejected, with confidence 0 and null entropy. The same applies to all texts if there are no
    trained models.
    """
    broadcast_identifier = docs.sparkSession.sparkContext.broadcast(identifier)

    def identify_batch(texts: pa.Array) -> tasks.ColumnValues:
        fitted: LanguageIdentifier = broadcast_identifier.value
        if not fitted.models.tables:
            return [[value] * len(texts) for value in (UNDETERMINED, None, 0.0, True)]
        entropies, sizes = fitted.models.cross_entropies(texts)
        best_indices = entropies.argmin(axis=1)
        min_entropies = entropies.min(axis=1)
        is_empty = sizes == 0
        odds = np.exp2(
            fitted.sharpness * sizes[:, None] * (min_entropies[:, None] - entropies)
        )
        thresholds = fitted.limits[
            best_indices, np.searchsorted(LENGTH_BANDS, sizes, "right")
        ]
        return (
            np.where(
                is_empty,
                UNDETERMINED,
                np.array(list(fitted.models.tables), object)[best_indices],
            ),
            pa.array(min_entropies, mask=is_empty),
            np.where(is_empty, 0, 1 / odds.sum(axis=1)),
            is_empty | (min_entropies > thresholds),
        )

    schema = (
        "language string, cross_entropy double, confidence double, rejected boolean"
    )
    result = tasks.make_text_udf(docs.sparkSession, identify_batch, schema)(
        tasks.sanitize_text(text)
    )
    return tasks.with_struct_fields(docs, result)


def _compute_label_entropies(texts: DataFrame, models: CharacterModels) -> DataFrame:
    """Compute each text's size and cross-entropy under every model and under its label's model."""
    broadcast_models = texts.sparkSession.sparkContext.broadcast(models)

    def score_batch(batch_texts: pa.Array, languages: pa.Array) -> tasks.ColumnValues:
        entropies, sizes = broadcast_models.value.cross_entropies(batch_texts)
        language_indices = {
            name: index for index, name in enumerate(broadcast_models.value.tables)
        }
        label_entropies = [
            row[language_indices[name]]
            for row, name in zip(entropies, languages.to_pylist())
        ]
        return sizes, list(entropies), label_entropies

    schema = "size bigint, entropies array<double>, own double"
    result = tasks.make_text_udf(texts.sparkSession, score_batch, schema)(
        "text", "language"
    )
    scored = tasks.with_struct_fields(
        texts.filter(col("language").isin(list(models.tables))), result
    )
    return scored.filter(col("size") > 0).select("language", "size", "entropies", "own")


def _log_loss(inverse_temperature: float) -> Column:
    """Return each text's log loss for its true language, in bits."""
    scale = inverse_temperature * col("size")
    min_entropy = array_min("entropies")
    total_odds = aggregate(
        "entropies",
        lit(0.0),
        lambda acc, entropy: acc + 2.0 ** (scale * (min_entropy - entropy)),
    )
    return log2(total_odds) + scale * (col("own") - min_entropy)
