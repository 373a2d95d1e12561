"""A character n-gram model of the words in a corpus, with Witten-Bell smoothing.

Each symbol is predicted from up to five preceding symbols in the same word. Unlike trigrams, this
is enough to distinguish a rare word from a sequence of common syllables. A context is packed into
an integer at six bits per symbol, with the most recent symbol in the highest bits, so contexts that
share a suffix are adjacent when sorted.
"""

import sys
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaymark.llm import arrays, tasks

SYMBOL_BITS, CONTEXT = 6, 5
ALPHABET_SIZE = 1 << SYMBOL_BITS
# Symbols 1-26 are a-z. Other letters share the rest below FORGOTTEN, a sentinel never seen in text.
BOUNDARY, FORGOTTEN = 0, ALPHABET_SIZE - 1
WORD_START = 0
MAX_NGRAMS = 1_000_000
SLICE_BYTES = 1 << 18
COUNT_BUFFER_SIZE = 500_000


def fit_spelling(
    docs: DataFrame, max_ngrams: int = MAX_NGRAMS, text: str = "text"
) -> "Spelling":
    """Fit a spelling model from n-gram counts. An empty corpus makes all letters equally likely.

    The model includes every trigram. Longer contexts come from the ``max_ngrams`` most frequent
    n-grams, and the rest back off to their trigrams.
    """
    texts = docs.select(tasks.sanitize_text(text).alias("text"))
    counts = tasks.map_batches(texts, _count_ngrams, "gram bigint, n bigint")
    counts = tasks.materialize(
        counts.groupBy("gram").agg(F.sum("n").alias("n")), "spelling-counts"
    )

    def count_trigrams(batches: tasks.Batches) -> Iterator[np.ndarray]:
        for batch in batches:
            contexts, symbols = np.divmod(batch["gram"].to_numpy(), ALPHABET_SIZE)
            trigram_ids = (
                contexts // ALPHABET_SIZE ** (CONTEXT - 2) * ALPHABET_SIZE + symbols
            )
            yield np.bincount(trigram_ids, batch["n"], ALPHABET_SIZE**3).astype(
                np.int64
            )

    trigram_counts = tasks.sum_count_vectors(
        counts, count_trigrams, ALPHABET_SIZE**3
    ).reshape(ALPHABET_SIZE, ALPHABET_SIZE, ALPHABET_SIZE)
    top_ngrams = tasks.collect_most_frequent(counts, "gram", max_ngrams).sort_by("gram")
    return Spelling(
        trigram_counts, top_ngrams["gram"].to_numpy(), top_ngrams["n"].to_numpy()
    )


class Spelling:
    """A character n-gram model built from trigram counts and sorted n-grams with their counts.

    Trigram counts are indexed by [previous symbol, symbol before that, next symbol].
    """

    def __init__(
        self, trigram_counts: np.ndarray, ngrams: np.ndarray, counts: np.ndarray
    ):
        self.bigrams = trigram_counts.sum(axis=1)
        unigram_probs = _smooth_counts(
            self.bigrams.sum(axis=0), np.full(ALPHABET_SIZE, 1 / ALPHABET_SIZE)
        )
        bigram_probs = _smooth_counts(self.bigrams, unigram_probs)
        self.trigram = _smooth_counts(trigram_counts, bigram_probs[:, None]).reshape(
            -1, ALPHABET_SIZE
        )
        # Consecutive non-letters between two words count as a single boundary.
        self.trigram[WORD_START, BOUNDARY] = 1
        self.contexts = ngrams // ALPHABET_SIZE
        self.symbols = (ngrams % ALPHABET_SIZE).astype(np.uint8)
        self.counts = counts.astype(np.float32)

    def predict(self, context: int) -> tuple[int, array]:
        """Return the longest known suffix of a context and each next symbol's surprisal in nats.

        Older symbols are masked with ``FORGOTTEN``, so a search can merge paths that differ only in
        those symbols.
        """
        divisor = ALPHABET_SIZE ** (CONTEXT - 2)
        probs = self.trigram[context // divisor]
        while divisor > 1 and context // divisor % ALPHABET_SIZE != BOUNDARY:
            next_divisor = divisor // ALPHABET_SIZE
            lower_bound = context - context % next_divisor
            start, end = self.contexts.searchsorted(
                (lower_bound, lower_bound + next_divisor)
            )
            if start == end:
                break
            counts = np.bincount(
                self.symbols[start:end], self.counts[start:end], ALPHABET_SIZE
            )
            probs = _smooth_counts(counts, probs)
            divisor = next_divisor
        if context // divisor % ALPHABET_SIZE != BOUNDARY:
            context |= divisor - 1
        return context, array("d", (-np.log(probs)).tobytes())


def followed_by(context: int, symbol: int) -> int:
    """Return the context after appending a symbol. A word boundary resets the context."""
    if symbol == BOUNDARY:
        return WORD_START
    return symbol << SYMBOL_BITS * (CONTEXT - 1) | context >> SYMBOL_BITS


@cache
def symbol_table() -> np.ndarray:
    """Return a lookup table from code point to symbol. Non-letters map to ``BOUNDARY``."""
    symbols = (
        27 + np.arange(sys.maxunicode + 1) % (FORGOTTEN - 27)
    ) * arrays.letter_table()
    symbols[ord("a") : ord("z") + 1] = range(1, 27)
    return symbols.astype(np.uint8)


def _smooth_counts(counts: np.ndarray, backoff_probs: np.ndarray) -> np.ndarray:
    backoff_weight = (counts > 0).sum(axis=-1, keepdims=True) + 1
    return (counts + backoff_weight * backoff_probs) / (
        counts.sum(axis=-1, keepdims=True) + backoff_weight
    )


def _extract_ngrams(texts: pa.Array) -> np.ndarray:
    """Return a packed n-gram for each letter and word ending, with the context in the high bits."""
    symbols = symbol_table().take(arrays.lower_code_points(texts)[0])
    padded = np.append(np.zeros(CONTEXT, np.uint8), symbols)
    contexts = np.zeros(len(symbols), np.int32)
    in_word = np.ones(len(symbols), bool)
    for lag in range(1, CONTEXT + 1):
        lagged_symbols = padded[CONTEXT - lag : -lag]
        in_word &= lagged_symbols != BOUNDARY
        contexts = contexts << SYMBOL_BITS | lagged_symbols * in_word
    ngrams = contexts.astype(np.int64) << SYMBOL_BITS | symbols
    return ngrams[ngrams != 0]


def _count_ngrams(batches: tasks.Batches) -> Iterator[tasks.ColumnValues]:
    """Count n-grams per slice and pre-aggregate them, flushing when the buffer is full."""

    def merge_counts(partial_counts: list[tasks.ColumnValues]) -> tasks.ColumnValues:
        ngrams, counts = (pa.concat_arrays(column) for column in zip(*partial_counts))
        encoded = ngrams.dictionary_encode()
        return encoded.dictionary, pa.array(
            np.bincount(encoded.indices, counts).astype(np.int64)
        )

    partial_counts = []
    for batch in tasks.slice_batches(batches, "text", SLICE_BYTES):
        partial_counts.append(
            pa.array(_extract_ngrams(batch["text"])).value_counts().flatten()
        )
        if sum(len(ngrams) for ngrams, _ in partial_counts) > 2 * COUNT_BUFFER_SIZE:
            partial_counts = [merge_counts(partial_counts)]
            if len(partial_counts[0][0]) > COUNT_BUFFER_SIZE:
                yield partial_counts.pop()
    if partial_counts:
        yield merge_counts(partial_counts)
