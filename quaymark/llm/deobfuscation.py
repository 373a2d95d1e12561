"""Deobfuscate leetspeak, letter spacing and character repetition with a noisy-channel model.

Each obfuscated word is expanded into a lattice of candidate decodings. The Viterbi algorithm finds
the most likely path given the channel costs and a character language model of the corpus. The
model's context resets at word boundaries, so words are decoded independently, and only those that
show signs of obfuscation need decoding.
"""

import sys
from collections.abc import Iterator
from functools import cache, cached_property, lru_cache
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quaymark.llm import arrays, spelling
from quaymark.llm.spelling import (
    BOUNDARY,
    WORD_START,
    Spelling,
    followed_by,
    symbol_table,
)

# Maps each digit or symbol to the letters it can represent.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "€": "e",
    "!": "il",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}
# Maps Cyrillic and Greek letters to their Latin lookalikes.
HOMOGLYPHS = dict(zip("асеіјкорѕхуαεικνορτυ", "aceijkopsxyaeikvoptu", strict=True))
# Symbols inserted between the letters of a word.
SEPARATOR_CHARACTERS = "._-*"
# Characters allowed in the gaps of a letter-spaced word, and the maximum gap width.
GAP_FILLERS, WIDEST_GAP = " \t\u00a0._-,/~", 3
# The full-width forms of the printable ASCII characters.
FULL_WIDTH = range(0xFF01, 0xFF5F)
# At the end of a word, these are treated as punctuation rather than obfuscation.
PUNCTUATION = "!|+._-*"
# The soft hyphen and zero-width characters.
INVISIBLE_CHARACTERS = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
# Channel costs, in nats.
SUBSTITUTION = 2.0
SPACING = 0.25
REPETITION = 3.0
LITERAL_SIGN = 4.0
# A doubled letter is suspicious if it accounts for less than this fraction of its occurrences.
RARE_DOUBLING = 0.001
# Words up to this length recur often enough for their decodings to be worth caching.
MAX_CACHED_WORD_LENGTH = 40

LETTER = 1
SIGN = 2
MAY_END_WORD = 4
UNSEEN = 8
FILLER = 16
HOMOGLYPH = 32
# A candidate decoding of part of a word: (text, model symbols, channel cost).
DecodingCandidate = tuple[str, list[int], float]


def fit_decoder(
    docs: DataFrame, text: str = "text", max_ngrams: int = spelling.MAX_NGRAMS
) -> "Decoder":
    """Fit a spelling model on all documents with ``fit_spelling`` and return its decoder."""
    return Decoder(spelling.fit_spelling(docs, max_ngrams, text))


class Decoder:
    """Detects potentially obfuscated words and finds the most likely decoding of each."""

    def __init__(self, model: Spelling):
        self.model = model
        self.rarely_doubled = (
            model.bigrams.diagonal() < RARE_DOUBLING * model.bigrams.sum(axis=1)
        )

    def restore(self, texts: pa.Array) -> list[str]:
        """Lowercase the texts, strip invisible characters and decode obfuscated words."""
        codes, offsets = arrays.lower_code_points(texts)
        invisible = np.flatnonzero(_build_character_class_table().take(codes) == UNSEEN)
        codes = np.delete(codes, invisible)
        offsets = offsets - np.searchsorted(invisible, offsets)
        codes[(codes >= FULL_WIDTH.start) & (codes < FULL_WIDTH.stop)] -= FULL_WIDTH[
            0
        ] - ord("!")
        starts, ends = self._suspects(codes)
        suspect_spans = list(zip(starts.tolist(), ends.tolist()))
        batch_text = codes.tobytes().decode("utf-32-le")
        restored = []
        bounds = zip(pairwise(offsets), pairwise(np.searchsorted(starts, offsets)))
        for (cursor, text_end), (first_span, end_span) in bounds:
            parts = []
            for start, end in suspect_spans[first_span:end_span]:
                decode = (
                    self._remembered
                    if end - start <= MAX_CACHED_WORD_LENGTH
                    else self.decode
                )
                parts += [batch_text[cursor:start], decode(batch_text[start:end])]
                cursor = end
            restored.append("".join([*parts, batch_text[cursor : text_end - 1]]))
        return restored

    def decode(self, word: str) -> str:
        """Return the word's lowest-cost decoding, using model contexts as Viterbi states."""
        predict = self._predict
        paths = {WORD_START: (0.0, None)}
        for arcs in build_lattice(word):
            next_paths = {}
            for context, (path_cost, path) in paths.items():
                for emitted, symbols, channel_cost in arcs:
                    state, cost = context, path_cost + channel_cost
                    for symbol in symbols:
                        matched_context, costs = predict(state)
                        state = followed_by(matched_context, symbol)
                        cost = cost + costs[symbol]
                    if state not in next_paths or cost < next_paths[state][0]:
                        next_paths[state] = cost, (path, emitted)
            paths = next_paths
        path, reversed_parts = paths[WORD_START][1], []
        while path:
            path, emitted = path
            reversed_parts.append(emitted)
        return "".join(reversed(reversed_parts))

    @cached_property
    def _predict(self):
        return lru_cache(1 << 15)(self.model.predict)

    @cached_property
    def _remembered(self):
        return lru_cache(1 << 16)(self.decode)

    def __getstate__(self) -> dict:
        return {"model": self.model, "rarely_doubled": self.rarely_doubled}

    def _suspects(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return spans of words with embedded symbols, unusual repeats, mixed scripts or gaps."""
        classes = _build_character_class_table().take(codes)
        is_letter = classes & LETTER != 0
        is_sign = classes & SIGN != 0
        is_word_char = classes & (LETTER | MAY_END_WORD) != 0
        is_suspect = is_sign & np.roll(
            is_letter, -1
        ) | is_sign & is_word_char & np.roll(is_letter, 1)

        is_repeat = is_letter & (codes == np.roll(codes, 1))
        repeat_indices = np.flatnonzero(is_repeat)
        is_suspect[repeat_indices] |= (
            is_repeat[repeat_indices - 1] | is_repeat[repeat_indices - 2]
        )
        is_suspect[repeat_indices] |= self.rarely_doubled[
            symbol_table()[codes[repeat_indices]]
        ]
        homoglyph_indices = np.flatnonzero(classes & HOMOGLYPH)
        is_latin = is_letter & (codes <= ord("z"))
        is_suspect[homoglyph_indices] |= (
            is_latin[homoglyph_indices - 1] | is_latin[homoglyph_indices + 1]
        )
        gaps = _find_letter_spacing_gaps(classes, is_word_char)
        in_word = is_letter | is_sign
        is_suspect[gaps] |= is_letter[gaps - 1] | is_letter[gaps + 1]
        in_word[gaps] = True

        starts, ends = arrays.find_true_runs(in_word)
        word_indices = np.unique(
            np.searchsorted(starts, np.flatnonzero(is_suspect), "right") - 1
        )
        return starts[word_indices], ends[word_indices]


def build_lattice(word: str) -> Iterator[list[DecodingCandidate]]:
    """Yield the candidates for each gap, each run of identical characters, and the word's end."""
    stripped = word.rstrip(GAP_FILLERS)
    for _, run in groupby(
        stripped, lambda character: character in GAP_FILLERS or character
    ):
        yield _get_run_candidates("".join(run))
    yield [(word[len(stripped) :], [BOUNDARY], 0.0)]


@lru_cache(1 << 12)
def _get_run_candidates(run: str) -> list[DecodingCandidate]:
    character, run_length = run[0], len(run)
    costs = {run: 0.0 if run.isalpha() or run.isspace() else LITERAL_SIGN}
    letters = LEETSPEAK.get(character, "") + HOMOGLYPHS.get(character, "")
    for letter in letters + character * character.isalpha():
        for decoded_length in range(1, min(run_length, 2) + 1):
            is_substituted = letter != character
            is_repeated = decoded_length < run_length
            costs[letter * decoded_length] = (
                SUBSTITUTION * is_substituted + REPETITION * is_repeated
            )
    if character in GAP_FILLERS + SEPARATOR_CHARACTERS:
        costs[""] = SPACING * run_length
    table = symbol_table()
    return [
        (text, [int(table[ord(char)]) for char in text], cost)
        for text, cost in costs.items()
    ]


def _find_letter_spacing_gaps(
    classes: np.ndarray, is_word_char: np.ndarray
) -> np.ndarray:
    """Return the gap positions within runs of three or more isolated characters."""
    is_character = (classes & (LETTER | SIGN) != 0) & (classes & FILLER == 0)
    isolated = np.flatnonzero(
        is_character & ~np.roll(is_word_char, 1) & ~np.roll(is_word_char, -1)
    )
    starts = isolated[:-1] + 1
    widths = np.diff(isolated) - 1
    is_gap = (widths >= 1) & (widths <= WIDEST_GAP)
    for offset in range(WIDEST_GAP):
        is_gap &= classes[starts + np.minimum(offset, widths - 1)] & FILLER != 0
    padded_is_gap = np.pad(is_gap, 1)
    is_gap &= padded_is_gap[:-2] | padded_is_gap[2:]
    return arrays.concat_ranges(starts[is_gap], widths[is_gap])


@cache
def _build_character_class_table() -> np.ndarray:
    classes = LETTER * arrays.letter_table().astype(np.uint8)
    for sign in [*LEETSPEAK, *SEPARATOR_CHARACTERS]:
        classes[ord(sign)] = SIGN if sign in PUNCTUATION else SIGN | MAY_END_WORD
    for characters, flag in (
        (INVISIBLE_CHARACTERS, UNSEEN),
        (GAP_FILLERS, FILLER),
        (HOMOGLYPHS, HOMOGLYPH),
    ):
        classes[list(map(ord, characters))] |= flag
    return classes
