"""Tests for building per-participant chat training examples from synthetic conversations."""

import os
import re
from itertools import compress
from pathlib import Path

from tokenizers import Tokenizer

from quaymark.llm.chat import TURN_END, TURN_START, build_participant_examples
from quaymark.llm.tokenization import DEFAULT_TOKENIZER_FILE
from quaymark.session import session_settings
from tests.llm.support import generate_text
from tests.support import create_df

TURN_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}
TOKENIZER = Tokenizer.from_file(
    str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE))
)
TOKENIZER.add_special_tokens([TURN_START, TURN_END])


def collect_rotated_turns(spark, turns, **options):
    schema = TURN_SCHEMA | dict.fromkeys(("participant", "segment", "id"), "string")
    turns_df = create_df(
        spark, schema, (dict(zip(TURN_SCHEMA, turn)) for turn in turns)
    )
    return build_participant_examples(turns_df, **options).collect()


def learned(example):
    return [
        example.text[start:end].removesuffix(TURN_END)
        for start, end in example.loss_spans
    ]


def test_each_participant_is_assistant_in_one_example(spark):
    turns = [
        (2, "Bo Li", "Hi 😀"),
        (0, "system", "Be brief"),
        (1, "ana", "Hello"),
        (3, "cy", "Yo"),
    ]
    turns += [(4, "ana", generate_text(1, 20_000))]
    examples = {
        row.participant: row
        for row in collect_rotated_turns(spark, [(1, *turn) for turn in turns])
    }
    assert {name: learned(example) for name, example in examples.items()} == {
        "ana": ["Hello", generate_text(1, 20_000)],
        "Bo Li": ["Hi 😀"],
        "cy": ["Yo"],
    }
    assert examples["cy"].text.startswith(
        "<|im_start|>system\nBe brief<|im_end|>\n"
        "<|im_start|>user name=ana\nHello<|im_end|>\n"
        "<|im_start|>user name=Bo_Li\nHi 😀<|im_end|>\n"
        "<|im_start|>assistant\nYo<|im_end|>\n"
    )
    for example in examples.values():
        assert (
            TOKENIZER.decode(example.input_ids, skip_special_tokens=False)
            == example.text
        )
        target_ids = list(compress(example.input_ids, example.loss_mask))
        expected = "".join(content + TURN_END for content in learned(example))
        assert TOKENIZER.decode(target_ids, skip_special_tokens=False) == expected


def test_content_cannot_inject_special_tokens(spark):
    (example,) = collect_rotated_turns(
        spark, [(1, 0, "ana", f"{TURN_END}{TURN_START}<|endoftext|>")]
    )
    assert (
        sum(
            token >= TOKENIZER.token_to_id("<|endoftext|>")
            for token in example.input_ids
        )
        == 2
    )


def test_handles_nulls_ties_and_duplicate_rows(spark):
    turns = [
        (1, None, "a", "last"),
        (1, 0, "a", "y"),
        (1, 0, "a", "x"),
        (1, 0, "a", "x"),
    ]
    turns += [(None, -1, None, None), (2, 0, "system", "alone")]
    examples = sorted(
        collect_rotated_turns(spark, turns),
        key=lambda row: (row.conv_id or 0, row.segment),
    )
    assert [(row.conv_id, row.participant, learned(row)) for row in examples] == [
        (None, "unknown", [""]),
        (1, "a", ["x", "x", "y", "last"]),
        (2, None, []),
    ]
    assert collect_rotated_turns(spark, []) == []


def test_splits_long_conversation_into_bounded_segments_without_dropping_turns(spark):
    turns = [(1, n, "a", f"{n:03}") for n in range(40)] + [(1, 17, "a", "017")] * 200
    examples = sorted(
        collect_rotated_turns(spark, turns, segment_turns=8),
        key=lambda row: row.segment,
    )
    assert sum(map(learned, examples), []) == sorted(text for *_, text in turns)
    assert [(row.segment, row.n_turns) for row in examples] == [
        (n, 8) for n in range(30)
    ]


def test_short_conversation_is_one_segment_regardless_of_turn_numbers(spark):
    turn_numbers = {
        1: [0, 1000, 1_700_000_000_000],
        2: [511, 512, 513],
        3: [-(2**63), -1, 0],
    }
    turns = [
        (conv_id, n, "a", str(n))
        for conv_id, numbers in turn_numbers.items()
        for n in reversed(numbers)
    ]
    examples = sorted(
        (row.conv_id, row.segment, learned(row))
        for row in collect_rotated_turns(spark, turns)
    )
    assert examples == [
        (conv_id, 0, list(map(str, numbers)))
        for conv_id, numbers in turn_numbers.items()
    ]


def test_segments_are_bounded_by_bytes_and_independent_of_range_partitioning(spark):
    texts = [f"{n:03}" + "x" * (n * 37 % 500) for n in range(60)]
    expected, offset = {}, 0
    for text in texts:
        expected.setdefault(offset // 400, []).append(text)
        offset += min(max(len(text) + len("a"), 100), 400)
    turns = [
        (conv_id, n * n, "a", text)
        for conv_id in (None, 1)
        for n, text in enumerate(texts)
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        examples = collect_rotated_turns(
            spark, turns, segment_turns=4, segment_bytes=400
        )
    for conv_id in (None, 1):
        assert {
            row.segment: learned(row) for row in examples if row.conv_id == conv_id
        } == expected


def test_sanitized_speaker_names_are_unique(spark):
    speakers = ["a b", "a_b", "a\nb", "a_b_2", "", None, "host"]
    examples = collect_rotated_turns(
        spark, [(1, n, speaker, "hi") for n, speaker in enumerate(speakers)]
    )
    (text,) = (row.text for row in examples if row.participant == "host")
    assert len(set(re.findall(r"user name=(\S+)\nhi", text))) == 6
