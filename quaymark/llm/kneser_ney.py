"""Interpolated Kneser-Ney character models, trained in Spark and stored as sorted arrays.

The formulas follow Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language
Modeling" (1998). Text is normalized to lowercase letters with a single space between words. Each
n-gram is packed into a 64-bit integer, 16 bits per character, with the last in the lowest bits.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    shiftrightunsigned,
    struct,
    when,
)

from quaymark.functions import alias_columns
from quaymark.llm import arrays, tasks

ORDER = 4
CHARACTER_BITS = 16
ALPHABET_SIZE = 1 << CHARACTER_BITS
SPACE_CODE_POINT = ord(" ")
COUNT_BUFFER_SIZE = 1_000_000


class Ngrams(NamedTuple):
    """Dictionary-encoded n-grams for a batch of texts, one ending at each character."""

    distinct: np.ndarray
    indices: np.ndarray
    sizes: np.ndarray


def extract_ngrams(texts: pa.Array) -> Ngrams:
    """Extract character n-grams from the texts. A text with no letters produces none."""
    codes, offsets = arrays.lower_code_points(texts)
    is_letter = arrays.letter_table().take(codes)
    keep_mask = is_letter.copy()
    keep_mask[1:] |= is_letter[:-1]
    # Map code points wider than 16 bits into the surrogate range, which valid text never uses.
    bmp_codes = np.where(codes < ALPHABET_SIZE, codes, 0xD800 + (codes & 0x7FF)).astype(
        np.uint16
    )
    characters = np.where(is_letter, bmp_codes, np.uint16(SPACE_CODE_POINT))[keep_mask]
    sizes = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)

    reversed_chars = np.append(
        characters[::-1], np.full(ORDER, SPACE_CODE_POINT, np.uint16)
    )
    ngrams = np.ndarray(len(characters), "<u8", reversed_chars, strides=(2,))[
        ::-1
    ].copy()
    # Left-pad each text's first n-grams with spaces so they don't overlap the previous text.
    starts = np.cumsum(sizes) - sizes
    padding = np.full(ORDER, SPACE_CODE_POINT, np.uint16).view(np.uint64)
    for num_chars in range(1, ORDER):
        positions = starts[sizes >= num_chars] + num_chars - 1
        ngrams[positions] = ngrams[positions] & _suffix_mask(
            num_chars
        ) | padding & ~_suffix_mask(num_chars)
    encoded = pa.array(ngrams).dictionary_encode()
    return Ngrams(encoded.dictionary.to_numpy(), encoded.indices.to_numpy(), sizes)


def count_ngrams(texts: DataFrame) -> DataFrame:
    """Aggregate (language, fold, text) rows into (language, fold, gram, n) counts."""
    keys = ["language", "fold", "gram"]

    def merge_counts(partial_counts: list[pa.Table]) -> tasks.ColumnValues:
        totals = (
            pa.concat_tables(partial_counts)
            .group_by(keys, use_threads=False)
            .aggregate([("n", "sum")])
        )
        return [totals[name].combine_chunks() for name in (*keys, "n_sum")]

    def count_partition(batches: tasks.Batches) -> Iterator[tasks.ColumnValues]:
        partial_counts = []
        for batch in tasks.slice_batches(batches, "text"):
            groups = set(zip(batch["language"].to_pylist(), batch["fold"].to_pylist()))
            for language, fold in groups:
                in_group = pc.and_(
                    pc.equal(batch["language"], language), pc.equal(batch["fold"], fold)
                )
                distinct, indices, _ = extract_ngrams(batch["text"].filter(in_group))
                labels = [pa.repeat(label, len(distinct)) for label in (language, fold)]
                counts = [distinct.view(np.int64), np.bincount(indices)]
                partial_counts.append(pa.table(labels + counts, names=[*keys, "n"]))
            if sum(map(len, partial_counts)) > COUNT_BUFFER_SIZE:
                yield merge_counts(partial_counts)
                partial_counts = []
        if partial_counts:
            yield merge_counts(partial_counts)

    schema = "language string, fold boolean, gram bigint, n bigint"
    return (
        tasks.map_batches(texts, count_partition, schema)
        .groupBy(*keys)
        .agg(F.sum("n").alias("n"))
    )


@dataclass(frozen=True)
class HashArray:
    """A lookup table keyed by sorted 64-bit hashes and queried by binary search."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "HashArray":
        hashes, sort_indices = _sorted_hashes(keys)
        return cls(hashes, values[sort_indices].astype(np.float32))

    def get(
        self, hashes: np.ndarray, sort_indices: np.ndarray, default: float
    ) -> np.ndarray:
        """Look up the output of ``_sorted_hashes`` and return values in the original key order."""
        result = np.full(len(hashes), default)
        if len(self.hashes):
            positions = np.minimum(
                np.searchsorted(self.hashes, hashes), len(self.hashes) - 1
            )
            result[sort_indices] = np.where(
                self.hashes[positions] == hashes, self.values[positions], default
            )
        return result


@dataclass(frozen=True)
class CharacterModels:
    """Discounted n-gram probabilities and context backoff weights, per language and order."""

    tables: dict[str, list[tuple[HashArray, HashArray]]]

    def probabilities(self, ngrams: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, per language, the conditional probability of each n-gram's last character."""
        suffixes = [ngrams & _suffix_mask(order) for order in range(1, ORDER + 1)]
        keys = [
            (_sorted_hashes(suffix), _sorted_hashes(suffix >> CHARACTER_BITS))
            for suffix in suffixes
        ]
        for order_tables in self.tables.values():
            probability = np.full(len(ngrams), 1 / ALPHABET_SIZE)
            for (discounted_probs, backoff_weights), (suffix, context) in zip(
                order_tables, keys
            ):
                probability = (
                    discounted_probs.get(*suffix, 0.0)
                    + backoff_weights.get(*context, 1.0) * probability
                )
            yield probability

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return bits per character, indexed [text, language], and each text's character count."""
        distinct, indices, sizes = extract_ngrams(texts)
        entropies = np.zeros((len(texts), len(self.tables)))
        nonempty = np.flatnonzero(sizes)
        indices = indices.astype(np.int64)
        starts = (np.cumsum(sizes) - sizes)[nonempty]
        for language_index, probability in enumerate(self.probabilities(distinct)):
            bits = np.add.reduceat((-np.log2(probability)).take(indices), starts)
            entropies[nonempty, language_index] = bits / sizes[nonempty]
        return entropies, sizes


def estimate_models(counts: DataFrame, max_ngrams: int) -> CharacterModels:
    """Estimate models from (language, gram, n) counts, collecting at most ``max_ngrams`` entries.

    The budget is split evenly across languages and orders, each keeping its most frequent n-grams.
    Totals and discounts are computed before pruning, and the probability mass of pruned n-grams
    backs off to the lower order, so each distribution still sums to one.
    """
    full_order_counts = counts.groupBy("language", "gram").agg(F.sum("n").alias("n"))
    # Lower orders use continuation counts: the number of distinct characters preceding the n-gram.
    suffix_structs = [
        struct(
            *alias_columns(
                order=lit(order),
                gram=_ngram_suffix(order),
                witness=_ngram_suffix(order + 1),
            )
        )
        for order in range(1, ORDER + 1)
    ]
    adjusted_count = when(col("order") == ORDER, F.sum("n")).otherwise(
        count_distinct("witness")
    )
    ngrams = full_order_counts.select("language", "n", inline(array(*suffix_structs)))
    ngrams = ngrams.groupBy("language", "order", "gram").agg(adjusted_count.alias("n"))
    context_window = Window.partitionBy(
        "language", "order", shiftrightunsigned("gram", CHARACTER_BITS)
    )
    ngrams = tasks.materialize(
        ngrams.withColumn("total", F.sum("n").over(context_window)), "ngrams"
    )

    n1, n2 = (count_if(col("n") == frequency) + 1 for frequency in (1, 2))
    discounts = sorted(
        ngrams.groupBy("language", "order").agg(n1 / (n1 + 2 * n2)).collect()
    )
    top_ngrams = _prune_ngrams(ngrams, max_ngrams // max(len(discounts), 1)).toArrow()
    tables = {}
    for language, order, discount in discounts:
        group = top_ngrams.filter(
            (pc.field("language") == language) & (pc.field("order") == order)
        )
        keys = group["gram"].to_numpy().view(np.uint64)
        discounted_probs = (group["n"].to_numpy() - discount) / group[
            "total"
        ].to_numpy()
        contexts, context_indices = np.unique(
            keys >> CHARACTER_BITS, return_inverse=True
        )
        backoff_weights = 1 - np.bincount(context_indices, discounted_probs)
        table_pair = HashArray.of(keys, discounted_probs), HashArray.of(
            contexts, backoff_weights
        )
        tables.setdefault(language, []).append(table_pair)
    return CharacterModels(tables)


def _prune_ngrams(ngrams: DataFrame, max_per_group: int) -> DataFrame:
    """Apply the lowest count cutoff that keeps at most ``max_per_group`` per language and order."""
    keys = ["language", "order"]
    cumulative_count = F.sum("count").over(Window.partitionBy(*keys).orderBy(desc("n")))
    counts_of_counts = (
        ngrams.groupBy(*keys, "n").count().withColumn("as_frequent", cumulative_count)
    )
    within_budget = counts_of_counts.filter(col("as_frequent") <= max_per_group)
    cutoffs = within_budget.groupBy(*keys).agg(F.min("n").alias("cutoff"))
    return ngrams.join(cutoffs, keys).filter(col("n") >= col("cutoff")).drop("cutoff")


def _suffix_mask(num_chars: int) -> np.uint64:
    return np.uint64((1 << CHARACTER_BITS * num_chars) - 1)


def _ngram_suffix(num_chars: int) -> Column:
    ngram = col("gram")
    return (
        ngram if num_chars >= ORDER else ngram.bitwiseAND(int(_suffix_mask(num_chars)))
    )


def _sorted_hashes(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hashes = arrays.mix64(keys)
    sort_indices = np.argsort(hashes)
    return hashes[sort_indices], sort_indices
