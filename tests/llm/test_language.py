"""Tests for character n-gram models and language identification on synthetic languages."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quaymark.llm.kneser_ney import (
    ALPHABET_SIZE,
    count_ngrams,
    estimate_models,
    extract_ngrams,
)
from quaymark.llm.language import fit_identifier, identify_language
from tests.llm.support import (
    SYLLABLES,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
)
from tests.support import create_df

LABELLED_SCHEMA = {"lang": "string", "text": "string"}
TRAINING_TEXTS = ["Abab, CAB!", "b ñab 42 abab", None, "cab"]


def fit_reference_kneser_ney(normalised_texts):
    """Return a function computing P(char | previous three) by the standard Kneser-Ney recursion."""
    padded = [f"   {text}" for text in normalised_texts]
    counts = {
        4: Counter(text[i : i + 4] for text in padded for i in range(len(text) - 3))
    }
    for order in (3, 2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def probability(ngram):
        if not ngram:
            return 1 / ALPHABET_SIZE
        order_counts = counts[len(ngram)]
        lower_order_prob = probability(ngram[1:])
        n1, n2 = (
            list(order_counts.values()).count(frequency) + 1 for frequency in (1, 2)
        )
        discount = n1 / (n1 + 2 * n2)
        successor_counts = [
            count for other, count in order_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return lower_order_prob
        backoff_mass = discount * len(successor_counts)
        return (
            max(order_counts[ngram] - discount, 0) + backoff_mass * lower_order_prob
        ) / sum(successor_counts)

    return probability


@pytest.fixture(scope="module")
def counts(spark):
    docs = create_documents_df(spark, TRAINING_TEXTS).fillna("")
    return count_ngrams(docs.selectExpr("'x' AS language", "true AS fold", "text"))


def test_probabilities_match_reference_kneser_ney(counts):
    distinct, indices, _ = extract_ngrams(pa.array(["Abz, cab"]))
    (actual,) = estimate_models(counts, 1000).probabilities(distinct)
    probability = fit_reference_kneser_ney(["abab cab ", "b ñab abab ", "cab "])
    text = "   abz cab "
    expected = [probability(text[i : i + 4]) for i in range(len(text) - 3)]
    assert actual[indices] == pytest.approx(expected, rel=1e-5)


def test_pruned_model_respects_size_limit_and_probabilities_sum_to_one(counts):
    models = estimate_models(counts, 16)
    assert (
        0 < sum(len(ngram_table.hashes) for ngram_table, _ in models.tables["x"]) <= 16
    )
    for ngram in extract_ngrams(pa.array(["abab z"])).distinct:
        (probabilities,) = models.probabilities(
            ngram >> 16 << 16 | np.arange(ALPHABET_SIZE, dtype=np.uint64)
        )
        assert probabilities.sum() == pytest.approx(1, abs=1e-5)


def test_identifies_held_out_texts_and_rejects_out_of_distribution_texts(spark):
    rows = [
        {"lang": name, "text": generate_text(n, 30, name)}
        for name in SYLLABLES
        for n in range(600)
    ]
    rows += [{"lang": None, "text": "zyx wvu"}, {"lang": "north"}]
    identifier = fit_identifier(
        create_df(spark, LABELLED_SCHEMA, rows), rejection_rate=0.05
    )
    held_out = [
        generate_text(n, 30, name) for name in SYLLABLES for n in range(1000, 1100)
    ]
    edge_cases = [
        None,
        "",
        "12 + 3 😀",
        "zyx wvu " * 20,
        "日本語 𠀀",
        generate_text(1, 100_000, "east"),
    ]
    rows = collect_sorted_by_id(
        identify_language(create_documents_df(spark, held_out + edge_cases), identifier)
    )

    assert [row.language for row in rows[:300]] == [
        name for name in SYLLABLES for _ in range(100)
    ]
    assert 0 < sum(row.rejected for row in rows[:300]) < 45
    assert all(0.9 < row.confidence <= 1 for row in rows[:300])
    assert {row[2:] for row in rows[300:303]} == {("und", None, 0, True)}
    assert all(row.rejected and row.language in SYLLABLES for row in rows[303:305])
    assert (rows[305].language, rows[305].rejected) == ("east", False)


def test_breaks_language_ties_alphabetically(spark):
    training_df = create_df(
        spark, LABELLED_SCHEMA, [{"lang": name, "text": "same words"} for name in "ba"]
    )
    (row,) = identify_language(
        create_documents_df(spark, ["words"]), fit_identifier(training_df)
    ).collect()
    assert (row.language, row.confidence, row.rejected) == ("a", 0.5, False)
