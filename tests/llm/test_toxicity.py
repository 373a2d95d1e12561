"""Test deobfuscation and toxicity scoring on synthetic texts and obfuscated insults."""

import math
import random
from functools import reduce
from itertools import product

import pyarrow as pa
import pytest

from quaymark.llm.deobfuscation import fit_decoder, build_lattice
from quaymark.llm.spelling import WORD_START, fit_spelling, followed_by
from quaymark.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
)
from tests.support import create_df

INSULTS = ("idiot", "stupid", "loser", "worthless")
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "$tup!d": "stupid",
    "st*pid": "stupid",
    "L0S3R": "loser",
    "1oser": "loser",
    "worthle$$": "worthless",
    "i d i o t": "idiot",
    "l.o.s.e.r": "loser",
    "s t u p 1 d": "stupid",
    "l  o  s  e  r": "loser",
    "s. t. u. p. i. d": "stupid",
    "i - d - i - o - t": "idiot",
    "l/o/s/e/r": "loser",
    "w 0 r 7 h l 3 5 5": "worthless",
    "l\u043es\u0435r": "loser",
    "ＩＤＩＯＴ": "idiot",
    "lloosseerr": "loser",
    "looooser": "loser",
    "stuupid": "stupid",
    "worthlesssss": "worthless",
    "idi\u200bot": "idiot",
}


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(1)
    insults = [rng.choice(INSULTS) if n % 5 == 0 else "" for n in range(500)]
    rows = [
        {
            "text": f"{generate_text(n, 10 * 3 ** (n % 4))} {insult} {generate_text(-n, 10)}",
            "toxic": int(n % 5 < 1),
        }
        for n, insult in enumerate(insults)
    ]
    edge_case_rows = [{"toxic": 0}, {"text": "idiot"}, *[rows[0]] * 300]
    return create_df(spark, DOCUMENT_SCHEMA | {"toxic": "int"}, rows + edge_case_rows)


@pytest.fixture(scope="module")
def decoder(examples):
    return fit_decoder(examples)


def test_restores_obfuscated_words_and_preserves_plain_text(decoder):
    plain_texts = [
        generate_text(7),
        "in 2024, at 3.50 an ou!!",
        "1, 2, 3",
        generate_text(8, language="east"),
        "",
    ]
    texts = [
        *(f"reth {obfuscated}, inth" for obfuscated in OBFUSCATED_INSULTS),
        *plain_texts,
    ]
    expected = [
        *(f"reth {word}, inth" for word in OBFUSCATED_INSULTS.values()),
        *plain_texts,
    ]
    assert decoder.restore(pa.array(texts)) == expected


@pytest.mark.parametrize(
    "word", ["1d10t", "l.o.5.3r", "th1n9", "a$$*", "o n", "w0r7hl3s5"]
)
def test_decode_selects_minimum_cost_path(decoder, word):
    def compute_path_cost(path):
        total = sum(channel_cost for _, _, channel_cost in path)
        context = WORD_START
        for symbol in (symbol for _, symbols, _ in path for symbol in symbols):
            total += decoder.model.predict(context)[1][symbol]
            context = followed_by(context, symbol)
        return total

    assert decoder.decode(word) == "".join(
        arc[0] for arc in min(product(*build_lattice(word)), key=compute_path_cost)
    )


def test_distinguishes_rare_word_from_common_substrings_and_adjacent_words(spark):
    texts = [
        "a los er mor on the less " * 30 + generate_text(1, 20_000),
        "loser moron " * 10,
    ]
    decoder = fit_decoder(create_documents_df(spark, texts))
    assert decoder.restore(pa.array(["a l o s e r.", "a m o r o n"])) == [
        "a loser.",
        "a moron",
    ]


@pytest.mark.parametrize("max_ngrams", [50, 100_000])
def test_spelling_model_respects_max_ngrams_and_probabilities_sum_to_one(
    examples, max_ngrams
):
    model = fit_spelling(examples, max_ngrams)
    assert 50 <= len(model.counts) <= max_ngrams
    for prefix in ("t", "th", "worthle", "zzzzzz", "qthing"):
        symbols = (ord(letter) - ord("a") + 1 for letter in prefix)
        _, costs = model.predict(reduce(followed_by, symbols, WORD_START))
        assert sum(math.exp(-cost) for cost in costs) == pytest.approx(1)


def test_detects_obfuscated_insults_in_unseen_texts(spark, examples, decoder):
    toxic_texts = [
        f"{generate_text(n, 200)} {word} {generate_text(n)}"
        for n, word in enumerate(OBFUSCATED_INSULTS, 1000)
    ]
    toxic_texts.append(f"{generate_text(1, 100_000)} loser")
    benign_texts = [None, "", *(generate_text(n, 200) for n in range(2000, 2050))]
    model = fit_toxicity(examples, decoder)
    rows = collect_sorted_by_id(
        score_toxicity(
            create_documents_df(spark, toxic_texts + benign_texts),
            model,
            keep_restored=True,
        )
    )
    assert [row.toxicity >= 0.5 for row in rows] == [True] * len(toxic_texts) + [
        False
    ] * len(benign_texts)
    assert rows[len(toxic_texts)].toxicity == min(row.toxicity for row in rows) > 0
    assert " idiot " in rows[0].restored_text


def test_model_trained_on_single_class_predicts_that_class(spark, examples, decoder):
    model = fit_toxicity(examples.filter("toxic = 0"), decoder)
    assert (
        score_toxicity(create_documents_df(spark, ["idiot"]), model).first().toxicity
        == 0
    )
