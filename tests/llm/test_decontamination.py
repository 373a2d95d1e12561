"""Test the suffix automaton and decontamination against brute force on synthetic benchmarks."""

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as some

from quaymark.llm.decontamination import decontaminate
from quaymark.llm.suffix_automaton import BenchmarkItem, SuffixAutomaton
from tests.llm import brute_force
from tests.llm.support import collect_sorted_by_id, create_documents_df, generate_text
from tests.support import create_df

TOKEN_LIST_STRATEGY = some.lists(some.integers(0, 2), max_size=12)


def create_benchmark_df(spark, items):
    rows = ({"item_id": item_id, "text": text} for item_id, text in items)
    return create_df(spark, {"item_id": "bigint", "text": "string"}, rows)


@settings(max_examples=300, deadline=None, database=None)
@given(some.lists(TOKEN_LIST_STRATEGY, max_size=4), TOKEN_LIST_STRATEGY)
def test_automaton_tracks_longest_match(items, stream):
    automaton = SuffixAutomaton([BenchmarkItem("item", tokens, 1) for tokens in items])
    ngrams = {
        ngram
        for item in items
        for size in range(13)
        for ngram in brute_force.windows(item, size)
    }
    expected = [
        max(
            (end - start for start in range(end) if tuple(stream[start:end]) in ngrams),
            default=0,
        )
        for end in range(1, len(stream) + 1)
    ]
    assert [match_length for _, match_length in automaton.stream(stream)] == expected


@pytest.mark.parametrize(("coverage", "block_bytes"), [(1.0, 1 << 20), (0.5, 250)])
def test_hits_match_brute_force(spark, coverage, block_bytes):
    rng = random.Random(1)

    def random_text(n_words):
        words = rng.choices(["a", "A", "b", "É", "7"], [4, 4, 6, 1, 1], k=n_words)
        return "".join(word + rng.choice([" ", ", ", "\n", "_"]) for word in words)

    items = [(n, random_text(rng.choice([6, 9, 10, 11, 25]))) for n in range(25)]
    items += [
        (3, random_text(12)),
        items[0],
        (None, "unnamed item"),
        (30, None),
        (31, "?!"),
        (32, "Lone"),
    ]
    texts = [random_text(rng.randrange(120)) for _ in range(80)]
    texts += [
        None,
        "",
        "a lone word",
        "an UNNAMED-item",
        "unnamed",
        "item",
        random_text(20_000),
    ]
    docs = create_documents_df(spark, texts)
    result_df = decontaminate(
        docs, create_benchmark_df(spark, items), 10, coverage, block_bytes=block_bytes
    )
    expected = brute_force.find_benchmark_hits(
        texts, items, lambda n: min(10, math.ceil(coverage * n))
    )
    assert [
        (row.n_words, row.hit_words, row.item_ids)
        for row in collect_sorted_by_id(result_df)
    ] == list(expected)


def test_removes_contaminated_spans_and_rejects_fully_contaminated_documents(spark):
    item = generate_text(1, 30)
    clean = generate_text(2, 50, "south")
    nine_words = " ".join(item.split()[:9])
    texts = [f"😀 {clean}: {item.upper()}. End", item, f"{clean} {nine_words}", None]
    rows = collect_sorted_by_id(
        decontaminate(
            create_documents_df(spark, texts), create_benchmark_df(spark, [(1, item)])
        )
    )
    assert [row.clean_text for row in rows] == [
        f"😀 {clean}: . End",
        "",
        texts[2],
        None,
    ]
    assert [row.kept for row in rows] == [True, False, True, True]
    assert [row.longest_match for row in rows] == [30, 30, 9, 0]
    assert rows[0].spans == [(len(clean) + 4, len(clean) + 4 + len(item))]


def test_empty_benchmark_leaves_documents_unchanged(spark):
    (row,) = decontaminate(
        create_documents_df(spark, ["some words"]), create_benchmark_df(spark, [])
    ).collect()
    assert (row.n_words, row.n_hit, row.clean_text) == (2, 0, "some words")
