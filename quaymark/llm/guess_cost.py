"""Estimate the guesses needed to crack a value, given knowledge of common password patterns.

A value is segmented into words, dates, repeats, keyboard walks and brute-force spans to minimize
the product of their guess counts, following Wheeler, "Low-Budget Password Strength Estimation"
(2016). Costs are in bits, so they are additive, and the search is linear in the value's length.
"""

import re
from array import array
from collections.abc import Iterable, Iterator
from heapq import merge
from itertools import pairwise
from math import inf, log2
from operator import attrgetter
from typing import NamedTuple

# Weak passwords and placeholder words, most common first.
COMMON_WORDS = """
    password secret admin test example changeme your token key api here default none null true false
    dummy sample placeholder redacted root user pass login welcome letmein change me my insert
    replace value string required missing invalid todo foo bar hello master dragon monkey iloveyou
    sunshine football princess summer winter spring autumn correct incorrect config env get
""".split()
# US keyboard rows, unshifted and shifted. Each row is offset half a key right of the one above.
KEYBOARD_ROWS = ("1234567890-=", "qwertyuiop[]\\", "asdfghjkl;'", "zxcvbnm,./")
SHIFTED_KEYBOARD_ROWS = ("!@#$%^&*()_+", "QWERTYUIOP{}|", 'ASDFGHJKL:"', "ZXCVBNM<>?")
KEY_POSITIONS = {
    key: (row, 2 * column + row)
    for rows in (KEYBOARD_ROWS, SHIFTED_KEYBOARD_ROWS)
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
}
ADJACENT_KEY_OFFSETS = {(0, -2), (0, 2), (-1, -1), (-1, 1), (1, -1), (1, 1)}
# Digits and symbols commonly substituted for letters.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}

YEAR = r"(?:19|20)\d\d"
MONTH = r"(?:1[0-2]|0?[1-9])"
DAY = r"(?:3[01]|[12]\d|0?[1-9])"
# Maps each date format to its number of possible values.
DATE_PATTERN_GUESSES = {
    re.compile(rf"(?=({YEAR}))"): 200,
    re.compile(rf"(?=({YEAR}([-./_]?){MONTH}\2{DAY}))"): 200 * 366 * 5,
    re.compile(rf"(?=({DAY}([-./_]?){MONTH}\2(?:{YEAR}|\d\d)))"): 300 * 366 * 5,
    re.compile(rf"(?=({MONTH}([-./_]?){DAY}\2(?:{YEAR}|\d\d)))"): 300 * 366 * 5,
}
REPEAT_PATTERN = re.compile(r"(.{1,16}?)\1+", re.DOTALL)
# Per-pattern penalty: the cost of guessing that a pattern comes next, and its kind.
PATTERN_BITS = 2.0
BRUTE_FORCE = "brute"
BY_START = attrgetter("start")


class Segment(NamedTuple):
    """A span of a value (end exclusive) and its guess cost in bits."""

    kind: str
    start: int
    end: int
    bits: float


class GuessCostEstimator:
    """Estimates guess costs using ``COMMON_WORDS`` followed by a ranked lowercase word list."""

    def __init__(self, words: Iterable[str] = ()):
        self.ranks = {
            word: rank
            for rank, word in enumerate(dict.fromkeys([*COMMON_WORDS, *words]), 2)
        }
        self.beginnings = {
            word[:end] for word in self.ranks for end in range(1, len(word) + 1)
        }

    def bits(self, value: str) -> float:
        """Return the base-2 logarithm of the estimated number of guesses for the value."""
        return sum(segment.bits for segment in self.segments(value))

    def segments(self, value: str) -> list[Segment]:
        """Return the minimum-cost segmentation, as a shortest path over character offsets."""
        min_bits = array("d", [0]) + array("d", [inf]) * len(value)
        pattern_by_end = {}
        for segment in self.candidates(value):
            if min_bits[segment.start] + segment.bits < min_bits[segment.end]:
                min_bits[segment.end] = min_bits[segment.start] + segment.bits
                pattern_by_end[segment.end] = segment
                if segment.kind == BRUTE_FORCE:
                    del pattern_by_end[segment.end]
        path, end = [], len(value)
        while end:
            start = next(
                (offset for offset in range(end, 0, -1) if offset in pattern_by_end), 0
            )
            brute_force = Segment(
                BRUTE_FORCE, start, end, min_bits[end] - min_bits[start]
            )
            path.append(pattern_by_end.get(end, brute_force))
            end = path[-1].start
        return path[::-1]

    def candidates(self, value: str) -> Iterator[Segment]:
        """Return all pattern matches and a brute-force segment per character, sorted by start."""
        brute_force_segments = (
            Segment(BRUTE_FORCE, offset, offset + 1, log2(_alphabet_size(character)))
            for offset, character in enumerate(value)
        )
        dates = (_match_dates(value, pattern) for pattern in DATE_PATTERN_GUESSES)
        matches = merge(
            self._words(value),
            self._repeats(value),
            _match_keyboard_walks(value),
            *dates,
            key=BY_START,
        )
        pattern_segments = (
            segment._replace(bits=segment.bits + PATTERN_BITS) for segment in matches
        )
        return merge(brute_force_segments, pattern_segments, key=BY_START)

    def _words(self, value: str) -> Iterator[Segment]:
        normalized = [
            LEET_SUBSTITUTIONS.get(character) or character.lower()
            for character in value
        ]
        for start in range(len(value)):
            word, num_altered = "", 0
            for end in range(start + 1, len(value) + 1):
                word += normalized[end - 1]
                num_altered += normalized[end - 1] != value[end - 1]
                if word not in self.beginnings:
                    break
                if word in self.ranks:
                    # Altering all letters is as easy to guess as altering one.
                    variation_bits = min(num_altered, end - start - num_altered + 1)
                    yield Segment(
                        "word", start, end, log2(self.ranks[word]) + variation_bits
                    )

    def _repeats(self, value: str) -> Iterator[Segment]:
        for match in REPEAT_PATTERN.finditer(value):
            repeat_count = len(match[0]) // len(match[1])
            yield Segment(
                "repeat", *match.span(), self.bits(match[1]) + log2(repeat_count)
            )


def _match_dates(value: str, pattern: re.Pattern) -> Iterator[Segment]:
    for match in pattern.finditer(value):
        yield Segment("date", *match.span(1), log2(DATE_PATTERN_GUESSES[pattern]))


def _match_keyboard_walks(value: str) -> Iterator[Segment]:
    """Yield adjacent-key runs, scored by first key, length, and turn positions and directions."""
    start, turns, direction = 0, 0, None
    for end, (prev_pos, pos) in enumerate(pairwise(map(KEY_POSITIONS.get, value)), 2):
        step = (
            (pos[0] - prev_pos[0], pos[1] - prev_pos[1]) if prev_pos and pos else None
        )
        if step not in ADJACENT_KEY_OFFSETS:
            start, turns, direction = end - 1, 0, None
            continue
        turns = turns + (step != direction)
        direction = step
        if end - start >= 3:
            bits = log2(len(KEY_POSITIONS)) + turns * log2(
                len(ADJACENT_KEY_OFFSETS) * (end - start)
            )
            yield Segment("walk", start, end, bits)


def _alphabet_size(character: str) -> int:
    if character in " _-.":
        return 4
    return 10 if character.isdigit() else 26 if character.islower() else 52
