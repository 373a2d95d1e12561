"""Test suffix arrays and exact substring deduplication against brute force."""

import random
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as some

from quaymark.llm.repeats import remove_repeats
from quaymark.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tests.llm import brute_force
from tests.llm.support import collect_sorted_by_id, create_documents_df, generate_text


@settings(max_examples=300, deadline=None, database=None)
@given(some.lists(some.sampled_from([0, 1, 2, 255]), max_size=70), some.integers(1, 4))
def test_suffix_array_and_lcp_match_brute_force(values, repeats):
    text = bytes(values) * repeats
    content = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(content)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    adjacent_suffixes = pairwise([b"", *(text[start:] for start in suffix_array)])
    expected = [len(commonprefix(pair)) for pair in adjacent_suffixes]
    assert (
        compute_permuted_lcp(content, suffix_array)[suffix_array].tolist() == expected
    )


def assert_matches_brute_force(spark, texts, window, **options):
    rows = collect_sorted_by_id(
        remove_repeats(create_documents_df(spark, texts), window, **options)
    )
    actual = [(list(map(tuple, row.removed)), row.kept_bytes) for row in rows]
    assert actual == list(brute_force.find_repeated_spans(texts, window))
    assert [row.n_bytes for row in rows] == [
        len((text or "").encode()) for text in texts
    ]


def test_handles_duplicates_overlaps_and_boundaries_with_standard_window(spark):
    passage = generate_text(0, 60)
    texts = [
        None,
        "",
        "short",
        "short",
        "x" * 200,
        "y" * 201,
        "ab" * 3000,
        generate_text(9, 20_000),
    ]
    texts += [
        f"{generate_text(1)} {passage} {generate_text(2)}",
        f"é{passage}",
        f"è{passage}",
        passage[:199],
    ]
    texts += [
        generate_text(3),
        generate_text(3),
        f"{generate_text(4)}|{generate_text(4)}",
        generate_text(9, 20_000)[50_000:50_200],
    ]
    texts += [generate_text(5)[:150], generate_text(5)[150:300], generate_text(5)]
    assert_matches_brute_force(spark, texts, 200)


@pytest.mark.parametrize(
    ("window", "shard_bytes"), [(1, 1 << 20), (13, 1 << 20), (16, 400)]
)
def test_finds_all_repeats_across_shards_and_with_skewed_anchors(
    spark, window, shard_bytes
):
    rng = random.Random(window)
    fragments = ["a", "b", "é", "a common line", "another phrase that many texts share"]
    texts = ["".join(rng.choices(fragments, [9, 9, 3, 1, 1], k=40)) for _ in range(150)]
    assert_matches_brute_force(spark, [*texts, "z"], window, shard_bytes=shard_bytes)


def test_distinguishes_rows_with_duplicate_or_null_ids(spark):
    texts = [
        "ü the same",
        "ü the same",
        "different",
        "first ä shared",
        "other ¤ shared",
    ]
    rows = remove_repeats(
        create_documents_df(spark, texts, [1, 1, 1, None, None]), 6
    ).collect()
    expected = ["", "", "different", "first �", "other �"]
    assert sorted(row.kept_text for row in rows) == expected
