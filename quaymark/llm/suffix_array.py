"""Build a shard's suffix array by induced sorting (SA-IS), and its permuted LCP array.

Based on Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure
Induced-Sorting" (2009), and Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix
Array" (2009). The scans are vectorised over chunks so that the inner loops run in NumPy.
"""

import numpy as np

from quaymark.llm.arrays import sliding_uint64_view

PENDING = -1


def build_suffix_array(content: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic order."""
    text = np.zeros(len(content) + 1, np.uint16)
    text[:-1] = content.astype(np.uint16) + 1
    return _sort_suffixes(text)[1:]


def compute_permuted_lcp(content: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return, in text order, each suffix's LCP length with its predecessor in ``suffix_array``.

    If both suffixes are preceded by the same byte, the value is the previous offset's minus one.
    Only the remaining, irreducible values are computed by comparison, eight bytes at a time.
    """
    size = len(content)
    predecessors = np.full(size, size)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    words = sliding_uint64_view(content).copy()
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (np.diff(predecessors) == 1) & (
        content[:-1] == content[predecessors[1:] - 1]
    )
    starts = np.flatnonzero(~is_reducible)

    lcp = np.zeros(len(starts), np.int64)
    active_pairs = np.arange(len(starts))
    left = starts
    right = predecessors[starts]
    max_lcp = size - np.maximum(left, right)
    while len(active_pairs):
        diff_bits = words[left] ^ words[right]
        lcp[active_pairs] += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        matching = np.flatnonzero(
            (diff_bits == 0) & (np.maximum(left, right) + 8 < size)
        )
        active_pairs = active_pairs[matching]
        left = left[matching] + 8
        right = right[matching] + 8
    match_ends = starts + np.minimum(lcp, max_lcp)
    return np.repeat(match_ends, np.diff(starts, append=size)) - np.arange(size)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Sort the suffixes of a text that ends with a unique 0 sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int64)
    is_s_type = _classify_suffixes(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)
    buckets = _Buckets(text, is_s_type)
    suffix_array = buckets.induce(lms_positions)
    sorted_lms = suffix_array.compress(is_lms[suffix_array])
    reduced_text = _rank_lms_substrings(text, lms_positions, sorted_lms)
    if int(reduced_text.max()) + 1 < len(reduced_text):
        sorted_lms = lms_positions[_sort_suffixes(reduced_text)]
    return buckets.induce(sorted_lms)


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes, which are smaller than the next suffix.

    All positions in a run of equal symbols take the type of the run's last position.
    """
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    is_ascending = text[:-1] < text[1:]
    return np.append(
        np.repeat(is_ascending[run_ends], np.diff(run_ends, prepend=-1)), True
    )


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each leftmost S-type (LMS) substring, in text order."""
    position_to_index = np.empty(len(text), np.int32)
    position_to_index[lms_positions] = np.arange(len(lms_positions))
    indices = position_to_index[sorted_lms]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[indices]
    differs_from_previous = np.append(False, lengths[1:] != lengths[:-1])
    unresolved = np.flatnonzero(~differs_from_previous)[1:]
    offset = 0
    while len(unresolved):
        is_mismatch = (
            text[sorted_lms[unresolved] + offset]
            != text[sorted_lms[unresolved - 1] + offset]
        )
        differs_from_previous[unresolved[is_mismatch]] = True
        unresolved = unresolved[~is_mismatch & (lengths[unresolved] > offset)]
        offset = offset + 1
    ranks = np.cumsum(differs_from_previous)
    reduced_text = np.empty(len(lms_positions), np.min_scalar_type(ranks[-1]))
    reduced_text[indices] = ranks
    return reduced_text


class _Buckets:
    """Suffix array layout: one bucket per symbol, with L-type suffixes before S-type suffixes."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray):
        sizes = np.bincount(
            2 * text.astype(np.int64) + is_s_type, minlength=2 * int(text.max()) + 2
        )
        bounds = np.append(0, np.cumsum(sizes))
        self.text = text
        self.starts = bounds[:-1:2]
        self.middles = bounds[1::2]
        self.ends = bounds[2::2]
        self.holds_smaller = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
        # The symbol before each suffix if that position is L-type (respectively S-type), else 0.
        self.larger_before = np.roll(text * ~is_s_type, 1)
        self.smaller_before = np.roll(text * is_s_type, 1)

    def induce(self, lms_positions: np.ndarray) -> np.ndarray:
        """Induce the L-type suffix order from the LMS suffixes, then the S-type order from that."""
        size = len(self.text)
        suffix_array = np.where(self.holds_smaller, 0, PENDING)
        _append_to_buckets(
            suffix_array, self.middles.copy(), self.text[lms_positions], lms_positions
        )
        _induce_sort(suffix_array, self.starts.copy(), self.larger_before)
        suffix_array[1:][self.holds_smaller[1:]] = PENDING
        reversed_array = suffix_array[::-1].copy()
        _induce_sort(reversed_array, size - self.ends, self.smaller_before)
        return reversed_array[::-1].copy()


def _induce_sort(
    suffix_array: np.ndarray, bucket_heads: np.ndarray, preceding_symbols: np.ndarray
) -> None:
    """Run one in-place induced-sorting pass, inserting suffix ``i - 1`` on scanning suffix ``i``.

    Entries up to the next ``PENDING`` slot are processed together in vectorised chunks.
    """
    cursor, chunk_size = 0, 1
    while cursor < len(suffix_array):
        chunk = suffix_array[cursor : cursor + chunk_size]
        min_index = chunk.argmin()
        if chunk[min_index] == PENDING:
            chunk = chunk[:min_index]
        symbols = preceding_symbols[chunk]
        inducing_indices = (symbols != 0).nonzero()[0]
        _append_to_buckets(
            suffix_array,
            bucket_heads,
            symbols[inducing_indices],
            chunk[inducing_indices] - 1,
        )
        cursor = cursor + len(chunk)
        chunk_size = 2 * len(chunk) + 1024


def _append_to_buckets(
    suffix_array: np.ndarray,
    bucket_heads: np.ndarray,
    symbols: np.ndarray,
    starts: np.ndarray,
) -> None:
    """Write suffixes to the next free slots of their symbols' buckets, preserving their order."""
    sort_order = symbols.argsort(kind="stable")
    symbols = symbols[sort_order].astype(np.int64)
    indices = np.arange(len(symbols))
    run_starts = indices.copy()
    run_starts[1:] *= symbols[1:] != symbols[:-1]
    slots = bucket_heads[symbols] + indices - np.maximum.accumulate(run_starts)
    suffix_array[slots] = starts[sort_order]
    bucket_heads[symbols] = slots + 1
