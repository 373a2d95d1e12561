"""Build a packing plan from a length histogram: which lengths to pack together, and how often.

Uses the histogram packing method of Krell et al., "Efficient Sequence Packing without
Cross-contamination" (2021). The problem size depends only on the context window, not the corpus.
"""

from bisect import bisect_left, insort
from collections import Counter

import numpy as np

MAX_PACKING_DEPTH = 3
MAX_EXTENSIONS = 60
STEPS_PER_EXTENSION = 150

# Maps each combination of chunk lengths to the number of sequences that use it.
PackingPlan = Counter[tuple[int, ...]]


def plan_sequences(histogram: np.ndarray) -> PackingPlan:
    """Build a plan with ``histogram[n]`` slots of length n. The last index is the window size."""
    window = len(histogram) - 1
    remaining = histogram.tolist()
    # Handle full-window chunks separately: they can't be combined and would dwarf the other counts.
    plan: PackingPlan = Counter({(window,): remaining[window]})
    remaining[window] = 0
    combinations = enumerate_packing_combinations(window)
    repeats = solve_repeats(combinations, np.array(remaining, float))
    for row in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats >= 0.5)]:
        lengths = tuple(length for length in combinations[row].tolist() if length)
        num_sequences = min(
            round(repeats[row]), *(remaining[n] // lengths.count(n) for n in lengths)
        )
        plan[lengths] += num_sequences
        for length in lengths:
            remaining[length] -= num_sequences
    return plan + _pack_best_fit_decreasing(remaining)


def enumerate_packing_combinations(window: int) -> np.ndarray:
    """List all ways to fill the window with up to three lengths, as zero-padded descending rows."""
    shortest, middle = np.mgrid[
        : window // MAX_PACKING_DEPTH + 1, : window // 2 + 1
    ].reshape(2, -1)
    longest = window - shortest - middle
    return np.column_stack([longest, middle, shortest])[
        (shortest <= middle) & (middle <= longest)
    ]


def solve_repeats(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit each combination's repeat count to the histogram using non-negative least squares.

    Runs projected gradient descent on a working set of combinations. Each iteration adds some that
    would reduce the error and removes those whose count drops to zero. This keeps the solution
    sparse, so rounding the counts introduces little error.
    """
    repeats = np.zeros(len(combinations))
    rng = np.random.default_rng(0)
    working_set = np.flatnonzero(combinations[:, -1] == 0)
    for _ in range(MAX_EXTENSIONS):
        columns = combinations[working_set].T.copy()
        repeats[working_set] = _run_projected_gradient(
            columns, repeats[working_set], histogram
        )
        gains = _compute_residual(columns, repeats[working_set], histogram)[
            combinations
        ].sum(axis=1)
        if gains.max() < 0.05:
            break
        # The top candidates all share a few lengths, so use seeded sampling to diversify them.
        sampled = np.argsort(gains * rng.random(len(gains)) ** 4)[
            -len(histogram) // 4 :
        ]
        working_set = np.union1d(np.flatnonzero(repeats), sampled[gains[sampled] > 0])
    return repeats


def _compute_residual(
    columns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    residual = histogram - np.bincount(
        columns.ravel(), np.tile(repeats, MAX_PACKING_DEPTH), len(histogram)
    )
    residual[0] = 0
    return residual


def _run_projected_gradient(
    columns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Run accelerated projected gradient descent, preconditioned by the Gram matrix row sums."""
    length_counts = np.bincount(columns.ravel(), minlength=len(histogram))
    length_counts[0] = 0
    step_sizes = 1 / length_counts[columns].sum(axis=0)
    lookahead = repeats
    for iteration in range(STEPS_PER_EXTENSION):
        gains = _compute_residual(columns, lookahead, histogram)[columns].sum(axis=0)
        updated = np.maximum(lookahead + step_sizes * gains, 0)
        repeats, lookahead = updated, updated + iteration / (iteration + 3) * (
            updated - repeats
        )
    return repeats


def _pack_best_fit_decreasing(remaining: list[int]) -> PackingPlan:
    """Pack the remaining chunks using best-fit decreasing, filling identical bins in bulk."""
    window = len(remaining) - 1
    bins = [(window, (), sum(remaining))]
    for length in range(window, 0, -1):
        while remaining[length]:
            free_space, lengths, count = bins.pop(bisect_left(bins, (length,)))
            chunks_per_bin = min(free_space // length, remaining[length])
            bins_used = min(count, remaining[length] // chunks_per_bin)
            remaining[length] -= chunks_per_bin * bins_used
            insort(
                bins,
                (
                    free_space - chunks_per_bin * length,
                    lengths + (length,) * chunks_per_bin,
                    bins_used,
                ),
            )
            if count > bins_used:
                insort(bins, (free_space, lengths, count - bins_used))
    plan: PackingPlan = Counter()
    for _, lengths, count in bins:
        plan[lengths] += count if lengths else 0
    return plan
