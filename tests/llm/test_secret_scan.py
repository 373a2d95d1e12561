"""Tests for guess cost estimation and secret scanning. All credentials are fake."""

import random

import pytest

from quaymark.llm.guess_cost import GuessCostEstimator
from quaymark.llm.secret_scan import get_most_frequent_words, scan_secrets
from tests.llm import brute_force
from tests.llm.support import collect_sorted_by_id, create_documents_df, generate_text

STRONG_SECRET = "x7#Kq!9zV2$mR4"


@pytest.mark.parametrize(
    ("value", "kinds"),
    [
        ("P@ssw0rd", ["word"]),
        ("harbour1987-03-21", ["word", "date"]),
        ("qwertyuiop", ["walk"]),
        ("zxcvfr4321", ["walk"]),
        ("k9k9k9k9k9", ["repeat"]),
        ("dragonJ8w", ["word", "brute"]),
        ("", []),
    ],
)
def test_segments_value_into_expected_patterns(value, kinds):
    assert [
        segment.kind for segment in GuessCostEstimator(["harbour"]).segments(value)
    ] == kinds


def test_segmentation_minimizes_guess_cost():
    rng = random.Random(1)
    estimator = GuessCostEstimator(["as", "ask", "sword"])

    def compute_min_cost(candidates, start):
        next_segments = (segment for segment in candidates if segment.start == start)
        return min(
            (
                segment.bits + compute_min_cost(candidates, segment.end)
                for segment in next_segments
            ),
            default=0,
        )

    for _ in range(100):
        value = "".join(
            rng.choices(["pas", "sword", "sdf", "19", "99", "k", "11"], k=4)
        )
        expected = compute_min_cost(list(estimator.candidates(value)), 0)
        assert estimator.bits(value) == pytest.approx(expected)


def test_fixed_pattern_matches_are_always_reported(spark):
    rng = random.Random(2)
    fragments = ["Token", "API_KEY", "apikey", "paſſword", "toKen", ": ", *"=\"' 😀"]
    fragments += ["AKIA", "QWERTY", "deadbeef" * 2, "0" * 16, "aaaa", "\n"]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(300)]
    texts += [None, "", f"{generate_text(1, 50_000)} secret={'Zx9' * 5000}"]
    rows = collect_sorted_by_id(scan_secrets(create_documents_df(spark, texts)))
    actual = [
        [secret[:3] for secret in row.secrets if secret.kind != "guess"] for row in rows
    ]
    assert actual == [brute_force.find_fixed_pattern_secrets(text) for text in texts]
    assert {kind for secrets in actual for kind, _, _ in secrets} == {
        "assign",
        "access",
        "hex",
    }


def test_redacts_high_entropy_values_but_not_prose_or_placeholders(spark):
    benign_texts = [
        "the password is unquestionably weak",
        "pwd=your_password_here",
        STRONG_SECRET,
        None,
    ]
    secret_templates = [
        "pwd: {}, ok",
        'passphrase = "{}"',
        "db://me:{}@host",
        "Bearer {}",
        "run --token {}",
    ]
    texts = [
        *benign_texts,
        *(template.format(STRONG_SECRET) for template in secret_templates),
        f"token={'ab12' * 10}",
    ]
    docs = create_documents_df(spark, texts)
    rows = collect_sorted_by_id(scan_secrets(docs, get_most_frequent_words(docs)))
    redacted = [
        template.format("<SECRET>") for template in (*secret_templates, "token={}")
    ]
    assert [row.redacted_text for row in rows] == benign_texts + redacted


def test_redacts_config_and_xml_values_but_not_unknown_words_or_variable_lookups(spark):
    benign_texts = [
        "the token is unavailable",
        "a bearer instrument",
        'pwd = os.environ["DB_LOGIN"]',
    ]
    benign_texts += [
        "pwd = vault.fetch(name)",
        "pwd=${DATABASE_LOGIN}",
        "bypass=x9$Kq2!mZp7",
    ]
    secret_templates = [
        "DB_PASS={}",
        "secret_key_base: {}",
        "<password>{}</password>",
        "my pwd is {}.",
    ]
    texts = [
        *benign_texts,
        *(template.format(STRONG_SECRET) for template in secret_templates),
        "my pwd is 'xkqzjwvbtm'",
    ]
    redacted = [
        template.format("<SECRET>")
        for template in (*secret_templates, "my pwd is '{}'")
    ]
    rows = collect_sorted_by_id(scan_secrets(create_documents_df(spark, texts)))
    assert [row.redacted_text for row in rows] == benign_texts + redacted


def test_ranks_words_by_corpus_frequency(spark):
    docs = create_documents_df(
        spark, ["Pear, pear fig.", "fig pear 42 apple", "zest x1", None]
    )
    assert get_most_frequent_words(docs, size=3) == ["pear", "fig", "apple"]
