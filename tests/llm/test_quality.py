"""Tests for the quality filter on synthetic prose and low-quality text."""

import math
import random
import re
from collections import Counter

import pytest

from quaymark.llm.quality import fit_log_ratios, score_quality
from tests.llm import brute_force
from tests.llm.support import collect_sorted_by_id, create_documents_df, generate_text
from tests.support import get_executed_plan

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "é😀", "<#>", "\r\n", *"  \n\t\x0b  \x1c"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(150)]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(150)]
    texts += [
        None,
        "",
        "x " * 8,
        "x " * 9,
        f"{generate_text(1, 30_000)}\n{generate_text(1, 50)}",
    ]
    scored_df = score_quality(create_documents_df(spark, texts), [0])
    rows = collect_sorted_by_id(scored_df)
    assert [tuple(map(row.__getitem__, METRIC_COLUMNS)) for row in rows] == [
        brute_force.compute_text_metrics(text) for text in texts
    ]
    for row in rows:
        assert row.base_failed == (
            row.n_words < 20 or row.n_repeat_words > 0.3 * row.n_words
        )
        assert row.kept != row.base_failed
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(scored_df))


def test_score_is_mean_ngram_log_ratio(spark):
    texts = ["red fox, red", "red hen", "fox!! fox!!"]

    def extract_ngrams(text):
        tokens = re.findall(r"\w+|[^\w\s]+", text)
        return tokens + brute_force.windows(tokens, 2)

    raw_counts, target_counts = (
        Counter(ngram for text in corpus for ngram in extract_ngrams(text))
        for corpus in (texts, texts[:2])
    )
    scale = target_counts.total() / raw_counts.total()
    log_ratios = {
        ngram: math.log((target_counts[ngram] + 1) / (raw_counts[ngram] * scale + 1))
        for ngram in raw_counts
    }
    expected = [
        sum(map(log_ratios.get, extract_ngrams(text))) / len(extract_ngrams(text))
        for text in texts
    ]

    docs = create_documents_df(spark, texts)
    scored_df = score_quality(
        docs, fit_log_ratios(docs, docs.filter("doc_id < 2"), prior=1)
    )
    assert [
        row.quality_score for row in collect_sorted_by_id(scored_df)
    ] == pytest.approx(expected, abs=0.001)


def test_rejects_low_quality_text_and_keeps_unlabelled_prose(spark):
    texts = [generate_text(n) for n in range(200)]
    texts += [generate_text(n).upper().replace(" ", "!! ") for n in range(200, 220)]
    texts += [generate_text(n).replace(" ", " | ") for n in range(220, 240)]
    docs = create_documents_df(spark, texts)
    scored_df = score_quality(docs, fit_log_ratios(docs, docs.doc_id < 60))
    assert [row.kept for row in collect_sorted_by_id(scored_df)] == [True] * 200 + [
        False
    ] * 40


def test_empty_target_corpus_applies_only_base_rules_and_min_score_is_inclusive(spark):
    docs = create_documents_df(spark, [generate_text(1), "too short"])
    scored_df = score_quality(docs, fit_log_ratios(docs, docs.limit(0)), min_score=0)
    assert [
        (row.quality_score, row.kept) for row in collect_sorted_by_id(scored_df)
    ] == [(0, True), (0, False)]
