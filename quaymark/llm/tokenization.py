"""Tokenize text with a public byte-level BPE vocabulary."""

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
# Pre-tokenization regex that splits the text before BPE merges are applied.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that a byte-level vocabulary maps to themselves; the rest map to U+0100 onwards.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def broadcast_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Load and broadcast a ``tokenizers`` file, by default the one in ``$TOKENIZER_DIR``."""
    tokenizer_path = (
        Path(path)
        if path
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    return spark.sparkContext.broadcast(
        Vocabulary(tokenizer_path.read_text(encoding="utf-8"))
    )


class Vocabulary:
    """BPE encoder that matches ``tokenizers`` but uses ``tiktoken``, which is several times faster.

    Both produce the same token IDs if there is no normalizer and merged tokens are numbered in
    merge priority order. Other tokenizer definitions raise ``ValueError``.
    """

    def __init__(self, definition: str):
        self.definition = definition
        config = json.loads(definition)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        self.special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.size = max([*model["vocab"].values(), *self.special.values()]) + 1
        merge_ids = [
            model["vocab"].get("".join(pair), -1) for pair in model.get("merges", [])
        ]
        has_standard_split = pre_tokenizer.get("use_regex") and not pre_tokenizer.get(
            "add_prefix_space"
        )
        if (
            config["normalizer"]
            or not has_standard_split
            or merge_ids != sorted(set(merge_ids))
        ):
            raise ValueError("the tokenizer is not a plain byte-level BPE")

    def encode(self, text: str, read_special: bool = True) -> np.ndarray:
        """Return uint32 token IDs. ``read_special=False`` encodes special tokens as plain text."""
        allowed_special = set(self.special) if read_special else set()
        try:
            return self._fast.encode_to_numpy(
                text, allowed_special=allowed_special, disallowed_special=()
            )
        except ValueError:
            # Fall back to tokenizers: tiktoken's regex fails on about a million consecutive spaces.
            self._general.encode_special_tokens = not read_special
            return np.array(
                self._general.encode(text, add_special_tokens=False).ids, np.uint32
            )

    @cached_property
    def _general(self) -> Tokenizer:
        return Tokenizer.from_str(self.definition)

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        non_printable_bytes = (
            byte for byte in range(256) if byte not in PRINTABLE_BYTES
        )
        code_point_to_byte = dict(enumerate(non_printable_bytes, 0x100))
        vocab = json.loads(self.definition)["model"]["vocab"]
        ranks = {
            token.translate(code_point_to_byte).encode("latin-1"): rank
            for token, rank in vocab.items()
        }
        return tiktoken.Encoding(
            "byte_bpe",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self.special,
        )
