"""Link 64-bit fingerprints within a Hamming distance using the generalised pigeonhole principle.

Split the bits into partitions, and give partition i a radius r_i >= -1 such that
sum(r_i + 1) = max_distance + 1. Two fingerprints within max_distance then differ by at most r_i
bits in some partition i (Qin et al., "GPH: Similarity Search in Hamming Space", 2018). This holds
for any such radii, so each fingerprint uses the allocation with the lowest estimated cost. The
estimates affect only the cost of the search, never its result.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from quaymark.functions import alias_columns
from quaymark.llm import arrays, tasks
from quaymark.llm.components import EDGE_SCHEMA, Edges, contract_to_star_forests
from quaymark.operators.joins import broadcast_if_small

FINGERPRINT_BITS = 64
HISTOGRAM_BITS = 16
# Shuffling one probe takes about as long as verifying this many candidates.
PROBE_COST = 100
PAIRS_PER_BATCH = 1 << 19


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    num_partitions: int | None = None,
    tile_rows: int = 1024,
) -> DataFrame:
    """Return edges with the same connected components as the graph of all near-duplicate pairs.

    ``fingerprints`` must have distinct values in ``fingerprint`` and is scanned several times. The
    number of bit partitions is derived from the row count unless ``num_partitions`` is given.
    Buckets with more than ``tile_rows`` index entries or probes are verified in tiles of that size.
    Tasks emit spanning forests, so a large cluster of near-duplicates never outputs all its pairs.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"the distance must lie between 0 and {FINGERPRINT_BITS - 1}")
    fingerprints = fingerprints.select("fingerprint")
    broadcast_partitions = fingerprints.sparkSession.sparkContext.broadcast(
        _fit_partitions(fingerprints, max_distance, num_partitions)
    )
    entries = tasks.map_batches(
        fingerprints,
        lambda batches: _emit_index_and_probe_entries(
            batches, broadcast_partitions.value, max_distance
        ),
        "bucket bigint, fingerprint bigint, is_probe boolean",
    )
    tiles = (
        _tile_buckets(entries, tile_rows)
        .repartition("tile")
        .sortWithinPartitions("tile", "is_probe")
    )
    return tasks.map_batches(
        tiles,
        lambda batches: contract_to_star_forests(
            _verify_candidate_pairs(batches, max_distance)
        ),
        EDGE_SCHEMA,
    )


def group_correlated_bits(
    co_occurrences: np.ndarray, count: int, num_partitions: int
) -> list[np.ndarray]:
    """Greedily group the most correlated bits into equal-width partitions.

    ``co_occurrences[i, j]`` counts the fingerprints with both bits i and j set. Grouping correlated
    bits confines skew to a few partitions, which a fingerprint can then skip.
    """
    bit_means = co_occurrences.diagonal() / max(count, 1)
    bit_stddevs = np.sqrt(bit_means * (1 - bit_means)) + 1e-9
    covariance = co_occurrences / max(count, 1) - np.outer(bit_means, bit_means)
    abs_correlation = np.abs(covariance) / np.outer(bit_stddevs, bit_stddevs)
    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for width in _partition_widths(num_partitions):
        group = []
        while len(group) < width:
            scores = abs_correlation[np.ix_(unassigned, group or unassigned)].sum(
                axis=1
            )
            group.append(unassigned.pop(scores.argmax()))
        groups.append(np.array(group))
    return groups


def allocate_radii(costs: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum-cost valid radii, indexed by [partition, fingerprint], and their cost.

    Uses dynamic programming. ``costs[i][r, f]`` is the cost of radius r in partition i for
    fingerprint f; radius -1 has zero cost.
    """
    budget, count = costs[0].shape
    min_costs = np.full((budget + 1, count), np.inf)
    min_costs[0] = 0
    choices = []
    for cost in costs:
        options = np.full((budget + 1, *min_costs.shape), np.inf)
        options[0] = min_costs
        for allocated in range(1, budget + 1):
            options[allocated, allocated:] = (
                min_costs[:-allocated] + cost[allocated - 1]
            )
        min_costs = options.min(axis=0)
        choices.append(options.argmin(axis=0))
    remaining, radii = np.full(count, budget), []
    for choice in reversed(choices):
        allocated = choice[remaining, np.arange(count)]
        radii.append(allocated - 1)
        remaining -= allocated
    return np.array(radii[::-1]), min_costs[budget]


@dataclass(frozen=True)
class _BitPartition:
    """A subset of the fingerprint bits, split into chunks for cost estimation.

    ``shares[i][d, v]`` is the fraction of fingerprints whose chunk i is at distance d from value v.
    """

    chunks: list[np.ndarray]
    shares: list[np.ndarray]
    count: int

    def costs(self, bits: np.ndarray) -> np.ndarray:
        """Estimate the cost of each radius for each fingerprint, assuming independent chunks."""
        distance_pmf, *other_pmfs = (
            shares[:, _pack_chunk_bits(bits, chunk)]
            for chunk, shares in zip(self.chunks, self.shares)
        )
        for chunk_pmf in other_pmfs:
            distance_pmf = np.array(
                [
                    (distance_pmf[: d + 1] * chunk_pmf[d::-1]).sum(axis=0)
                    for d in range(len(chunk_pmf))
                ]
            )
        return _radius_costs(sum(map(len, self.chunks)), self.count * distance_pmf)

    def masks(self, num_bits: int | None = None) -> np.ndarray:
        """Return every mask with ``num_bits`` of this partition's bits set (default: all bits)."""
        bit_masks = [1 << int(bit) for chunk in self.chunks for bit in chunk]
        subsets = combinations(
            bit_masks, len(bit_masks) if num_bits is None else num_bits
        )
        return np.array([sum(subset) for subset in subsets], np.uint64)


def _fit_partitions(
    fingerprints: DataFrame, max_distance: int, num_partitions: int | None
) -> list[_BitPartition]:
    def count_co_occurrences(batches: tasks.Batches) -> Iterator[np.ndarray]:
        for batch in batches:
            bits = _unpack_bits(batch).astype(np.float64)
            yield np.append(bits.T @ bits, len(bits)).astype(np.int64)

    totals = tasks.sum_count_vectors(
        fingerprints, count_co_occurrences, FINGERPRINT_BITS * FINGERPRINT_BITS + 1
    )
    co_occurrences = totals[:-1].reshape(FINGERPRINT_BITS, FINGERPRINT_BITS)
    count = int(totals[-1])
    num_partitions = num_partitions or min(
        range(1, max_distance + 2), key=lambda n: _uniform_cost(n, count, max_distance)
    )
    groups = [
        np.array_split(group, math.ceil(len(group) / HISTOGRAM_BITS))
        for group in group_correlated_bits(co_occurrences, count, num_partitions)
    ]
    chunks = [chunk for group in groups for chunk in group]
    offsets = np.cumsum([0, *(1 << len(chunk) for chunk in chunks)])

    def compute_histograms(batches: tasks.Batches) -> Iterator[np.ndarray]:
        for bits in map(_unpack_bits, batches):
            bins = [
                offset + _pack_chunk_bits(bits, chunk)
                for offset, chunk in zip(offsets, chunks)
            ]
            yield np.bincount(np.concatenate(bins), minlength=offsets[-1])

    frequencies = tasks.sum_count_vectors(
        fingerprints, compute_histograms, offsets[-1]
    ) / max(count, 1)
    tables = (
        _weights_by_distance(frequencies[start:end], max_distance)
        for start, end in pairwise(offsets)
    )
    return [
        _BitPartition(group, [next(tables) for _ in group], count) for group in groups
    ]


def _partition_widths(num_partitions: int) -> list[int]:
    return [
        len(part) for part in np.array_split(range(FINGERPRINT_BITS), num_partitions)
    ]


def _radius_costs(width: int, candidates_at_distance: np.ndarray) -> np.ndarray:
    probe_counts = [
        [float(math.comb(width, flips))] for flips in range(len(candidates_at_distance))
    ]
    return np.cumsum(
        candidates_at_distance + PROBE_COST * np.array(probe_counts), axis=0
    )


def _uniform_cost(num_partitions: int, count: int, max_distance: int) -> float:
    """Estimate one search's cost assuming uniform fingerprints. Larger counts favour wider keys."""
    costs = []
    for width in _partition_widths(num_partitions):
        candidates = [
            [count * math.comb(width, d) / 2**width] for d in range(max_distance + 1)
        ]
        costs.append(_radius_costs(width, np.array(candidates)))
    return allocate_radii(costs)[1][0]


def _weights_by_distance(histogram: np.ndarray, max_distance: int) -> np.ndarray:
    """Return the total histogram weight at each exact Hamming distance from each value."""
    table = np.zeros((max_distance + 1, len(histogram)), np.float32)
    table[0] = histogram
    for bit in range(len(histogram).bit_length() - 1):
        table[1:] += table[:-1, np.arange(len(histogram)) ^ (1 << bit)]
    return table


def _unpack_bits(batch: pa.RecordBatch) -> np.ndarray:
    raw_bytes = batch["fingerprint"].to_numpy().view(np.uint8)
    return np.unpackbits(raw_bytes, bitorder="little").reshape(-1, FINGERPRINT_BITS)


def _pack_chunk_bits(bits: np.ndarray, chunk: np.ndarray) -> np.ndarray:
    return bits[:, chunk] @ (1 << np.arange(len(chunk)))


def _emit_index_and_probe_entries(
    batches: tasks.Batches, partitions: Sequence[_BitPartition], max_distance: int
) -> Iterator[tasks.ColumnValues]:
    """Index each fingerprint once per partition and probe the buckets within its radii."""
    for batch in batches:
        values, bits = batch["fingerprint"].to_numpy(), _unpack_bits(batch)
        radii, _ = allocate_radii([partition.costs(bits) for partition in partitions])
        for partition_id, (partition, radius) in enumerate(zip(partitions, radii)):
            entry_groups = [(values, 0, False)]
            entry_groups += [
                (values[radius >= flips], flips, True)
                for flips in range(radius.max() + 1)
            ]
            for fingerprints, flips, is_probe in entry_groups:
                keys = fingerprints.view(np.uint64) & partition.masks()
                for flip_mask in partition.masks(flips):
                    buckets = (
                        arrays.mix64(keys ^ flip_mask).view(np.int64) ^ partition_id
                    )
                    yield buckets, fingerprints, np.full(len(fingerprints), is_probe)


def _tile_buckets(entries: DataFrame, tile_rows: int) -> DataFrame:
    """Split skewed buckets into a grid so each (index entry, probe) pair falls in one tile."""
    is_probe = col("is_probe")
    grid_sizes = entries.groupBy("bucket").agg(
        *alias_columns(
            member_bands=greatest(ceil(count_if(~is_probe) / tile_rows), lit(1)),
            probe_bands=greatest(ceil(count_if(is_probe) / tile_rows), lit(1)),
        )
    )
    skewed_buckets = tasks.materialize(
        grid_sizes.filter(greatest("member_bands", "probe_bands") > 1), "buckets"
    )
    member_bands = coalesce("member_bands", lit(1))
    probe_bands = coalesce("probe_bands", lit(1))
    band = pmod(
        xxhash64("fingerprint"), when(is_probe, probe_bands).otherwise(member_bands)
    )
    other_bands = sequence(
        lit(0).cast("bigint"), when(is_probe, member_bands).otherwise(probe_bands) - 1
    )
    tile_index = when(is_probe, col("other") * probe_bands + band).otherwise(
        band * probe_bands + col("other")
    )
    return (
        entries.join(broadcast_if_small(skewed_buckets), "bucket", "left")
        .withColumn("other", explode(other_bands))
        .select(xxhash64("bucket", tile_index).alias("tile"), "fingerprint", "is_probe")
    )


def _verify_candidate_pairs(
    batches: tasks.Batches, max_distance: int
) -> Iterator[Edges]:
    """Yield the pairs within ``max_distance``. Index entries must precede probes in each tile."""
    for batch in tasks.align_batches_to_groups(batches, "tile"):
        values = batch["fingerprint"].to_numpy()
        is_probe = batch["is_probe"].to_numpy(zero_copy_only=False)
        tile_starts = arrays.find_run_starts(batch["tile"].to_numpy())
        member_counts = np.add.reduceat(~is_probe, tile_starts)
        probe_rows = np.flatnonzero(is_probe)
        probe_tiles = np.searchsorted(tile_starts, probe_rows, "right") - 1
        for start, end in pairwise(
            arrays.chunk_boundaries_by_weight(
                member_counts[probe_tiles], PAIRS_PER_BATCH
            )
        ):
            chunk_tiles = probe_tiles[start:end]
            left = np.repeat(values[probe_rows[start:end]], member_counts[chunk_tiles])
            right = values[
                arrays.concat_ranges(
                    tile_starts[chunk_tiles], member_counts[chunk_tiles]
                )
            ]
            is_match = (
                np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            ) & (left > right)
            yield left[is_match], right[is_match]
