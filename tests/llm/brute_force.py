"""Brute-force reference implementations used to verify the operators."""

import re
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
from xxhash import xxh64_intdigest

WHITESPACE_TOKEN_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def windows(items, size):
    return [tuple(items[i : i + size]) for i in range(len(items) - size + 1)]


def positions_to_spans(positions):
    """Merge consecutive positions into sorted, half-open (start, end) spans."""
    grouped = groupby(enumerate(sorted(positions)), lambda pair: pair[1] - pair[0])
    return [
        (run[0][1], run[-1][1] + 1) for run in (list(pairs) for _, pairs in grouped)
    ]


def compute_text_metrics(text):
    """Count words, word characters, symbols, duplicate lines and words in repeated 8-grams."""
    words = WHITESPACE_TOKEN_PATTERN.findall(text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if WHITESPACE_TOKEN_PATTERN.search(line)
    ]
    ngrams = windows(words, 8)
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def find_benchmark_hits(texts, items, window_size_fn=lambda n_words: min(n_words, 10)):
    """Yield the word count, matched word positions and matched benchmark item IDs for each text."""
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        words = ALPHANUMERIC_PATTERN.findall(ascii_lower(text))
        for window in windows(words, window_size_fn(len(words))) if words else []:
            item_ids_by_window[window].add(item_id)
    sizes = {len(window) for window in item_ids_by_window}
    for text in texts:
        words, hit_positions, matched_ids = (
            ALPHANUMERIC_PATTERN.findall(ascii_lower(text)),
            set(),
            set(),
        )
        for size in sizes:
            for start, window in enumerate(windows(words, size)):
                if window in item_ids_by_window:
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_window[window]
        yield len(words), sorted(hit_positions), sorted(
            str(matched_id) for matched_id in matched_ids - {None}
        )


def simhash(text):
    words = WHITESPACE_TOKEN_PATTERN.findall(ascii_lower(text))
    shingles = windows(words, min(len(words), 3)) if words else []
    hash_bits = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    majority_bits = [
        "01"[2 * column.count("1") > len(hash_bits)] for column in zip(*hash_bits)
    ]
    return int("".join(majority_bits) or "0", 2)


def hamming_components(values, max_distance):
    """Label each value with the lowest index in its connected component.

    Two values are connected if their Hamming distance is at most ``max_distance``.
    """
    values = np.array([value % 2**64 for value in values], np.uint64)
    labels = np.full(len(values), -1)
    for root in range(len(values)):
        stack = [root] if labels[root] < 0 else []
        while stack:
            is_neighbour = (
                np.bitwise_count(values ^ values[stack.pop()]) <= max_distance
            )
            stack += np.flatnonzero(is_neighbour & (labels < 0)).tolist()
            labels[is_neighbour] = root
    return labels.tolist()


def find_repeated_spans(texts, window_size):
    """Yield the byte spans covered by repeated windows and the remaining bytes for each text."""
    encoded_texts = [(text or "").encode() for text in texts]

    def iter_windows(content):
        return (
            content[start : start + window_size]
            for start in range(len(content) - window_size + 1)
        )

    counts = Counter(
        window for content in encoded_texts for window in iter_windows(content)
    )
    for content in encoded_texts:
        covered = np.zeros(len(content), bool)
        for start, window in enumerate(iter_windows(content)):
            if counts[window] > 1:
                covered[start : start + window_size] = True
        yield positions_to_spans(np.flatnonzero(covered)), np.frombuffer(
            content, np.uint8
        )[~covered].tobytes()


def find_fixed_pattern_secrets(text, whole=False):
    """Return (kind, start, end) for each match of the three fixed secret patterns.

    Spans cover only the secret value, or the full match if ``whole`` is true.
    """
    key_pattern = "password|passwd|secret|token|api_?key"
    assignment_pattern = rf"""({key_pattern})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", re.compile(assignment_pattern, re.IGNORECASE | re.ASCII), 2, 8),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
        ("hex", re.compile("[0-9a-f]+"), 0, 32),
    ]
    findings = [
        (kind, *match.span(0 if whole else group))
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda secret: secret[1])
