"""Tests for tokenization, packing plans and sequence packing."""

import os
import random
from collections import Counter
from itertools import accumulate, combinations_with_replacement
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from quaymark.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    assign_chunks_to_sequences,
)
from quaymark.llm.packing_plan import (
    enumerate_packing_combinations,
    plan_sequences,
    solve_repeats,
)
from quaymark.llm.tokenization import DEFAULT_TOKENIZER_FILE, Vocabulary
from tests.llm.support import create_documents_df, generate_text
from tests.support import create_df, group_rows, collect_rows

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
TOKENIZER = Tokenizer.from_file(str(TOKENIZER_DIR / DEFAULT_TOKENIZER_FILE))


def encode_text(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


def test_token_ids_match_tokenizers_library():
    rng = random.Random(1)
    vocabulary = Vocabulary((TOKENIZER_DIR / DEFAULT_TOKENIZER_FILE).read_text())
    fragments = [
        "'s",
        "'LL",
        " ",
        "  ",
        "\n",
        "\x1c",
        "\x85",
        "\u00a0",
        "<|endoftext|>",
        "word",
        "42",
    ]

    def random_fragment():
        code_point = rng.randrange(rng.choice([0x250, 0xD800, 0x32400]))
        return (
            rng.choice(fragments)
            if code_point % 2 or 0xD800 <= code_point < 0xE000
            else chr(code_point)
        )

    texts = ["".join(random_fragment() for _ in range(40)) for _ in range(500)]
    for text in [*texts, "", "a" * 50_000, " " * 1_100_000 + "end"]:
        assert vocabulary.encode(text).tolist() == encode_text(text)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary((TOKENIZER_DIR / "word_bpe_49k.json").read_text())


def test_enumerates_each_combination_of_up_to_three_chunks_once():
    expected = [
        c[::-1] for c in combinations_with_replacement(range(21), 3) if sum(c) == 20
    ]
    assert sorted(map(tuple, enumerate_packing_combinations(20).tolist())) == sorted(
        expected
    )


def test_repeat_counts_satisfy_nnls_optimality_conditions():
    histogram = np.append(0, np.random.default_rng(2).integers(1000, size=48)).astype(
        float
    )
    combinations = enumerate_packing_combinations(48)
    repeats = solve_repeats(combinations, histogram)
    slot_counts = np.array([np.bincount(row, minlength=49)[1:] for row in combinations])
    neg_gradient = slot_counts @ (histogram[1:] - repeats @ slot_counts)
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 0.5
        and np.abs(neg_gradient[repeats > 0]).max() < 0.5
    )


@pytest.mark.parametrize(
    ("lengths", "scale", "most_padding"),
    [
        (
            np.random.default_rng(3).lognormal(6.3, 1, 20_000).astype(int) % 1024 + 1,
            10**6,
            0.001,
        ),
        (np.random.default_rng(4).integers(1, 40, 5_000), 1, 0.01),
        (np.array([1000, 1024, 1024]), 1, 0.01),
    ],
    ids=["huge-corpus", "short-texts", "no-partner"],
)
def test_plan_has_one_slot_per_chunk_and_bounded_padding(lengths, scale, most_padding):
    histogram = np.bincount(lengths, minlength=1025) * scale
    plan = plan_sequences(histogram)
    slot_counts = Counter()
    for combination, repeats in plan.items():
        assert sum(combination) <= 1024
        for length in combination:
            slot_counts[length] += repeats
    assert [slot_counts[length] for length in range(1025)] == histogram.tolist()
    assert 1 - lengths.sum() * scale / (1024 * plan.total()) < most_padding


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [
        None,
        "",
        " a" * 63,
        " a" * 64,
        generate_text(0, 9_000),
        *(generate_text(n, n) for n in range(90)),
    ]
    assigned_df = assign_chunks_to_sequences(
        tokenize_and_chunk(create_documents_df(spark, texts), window=64), window=64
    )
    chunks = collect_rows(assigned_df)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(assigned_df, 64, pad_id=7).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))

    def read_token_ids(chunk):
        ids = np.frombuffer(sequences[chunk["sequence_id"]].ids, "<u4")
        return ids[chunk["offset"] : chunk["offset"] + chunk["length"]].tolist()

    for (doc_id,), group in group_rows(
        sorted(chunks, key=lambda chunk: chunk["start"]), "doc_id"
    ).items():
        assert sum(map(read_token_ids, group), []) == [*encode_text(texts[doc_id]), 0]
        boundaries = [0, *accumulate(chunk["length"] for chunk in group)]
        assert [chunk["start"] for chunk in group] + [
            group[0]["doc_tokens"]
        ] == boundaries
    for (sequence_id,), group in group_rows(
        sorted(chunks, key=lambda chunk: chunk["offset"]), "sequence_id"
    ).items():
        sequence = sequences[sequence_id]
        boundaries = [0, *accumulate(chunk["length"] for chunk in group)]
        assert [*sequence.offsets, sequence.n_tokens] == boundaries
        padding = np.frombuffer(sequence.ids, "<u4")[sequence.n_tokens :].tolist()
        assert padding == [7] * (64 - sequence.n_tokens) * (
            sequence.n_tokens.bit_count() > 1
        )
    assert len({chunk["doc_id"] for chunk in chunks}) == len(texts)


def test_rejects_chunks_with_null_or_oversized_length(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        assign_chunks_to_sequences(
            create_df(spark, {"length": "bigint"}, [{}, {"length": 9}, {"length": 8}]),
            8,
        )
