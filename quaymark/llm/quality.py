"""Score document quality by similarity to a trusted set, using only Spark built-in functions.

Unigrams and bigrams of words and punctuation runs are hashed into buckets. One multinomial over the
buckets is fitted to the trusted texts and another to the raw corpus. A document's score is the mean
log-likelihood ratio of its n-grams (Xie et al., "Data Selection for Language Models via Importance
Resampling", 2023). Only bucket counts are shuffled; scoring is a map-only operation.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    concat,
    concat_ws,
    count_if,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from quaymark.functions import let, alias_columns
from quaymark.llm.tasks import array_literal, sanitize_text, with_struct_fields

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]+"
MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
# Log ratios are integer thousandths of a nat, so sums and filter results match across machines.
UNITS_PER_NAT = 1000


def fit_log_ratios(
    docs: DataFrame,
    trusted: DataFrame | Column,
    num_buckets: int = 1 << 15,
    prior: float = 5.0,
    text_col: str = "text",
) -> list[int]:
    """Return each n-gram bucket's log-likelihood ratio of ``trusted`` to all of ``docs``.

    ``trusted`` is a DataFrame of texts or a filter condition on ``docs``. Each trusted count is
    compared with the count expected from the raw corpus, with ``prior`` added to both for
    smoothing. Rare buckets therefore carry little weight, and all ratios are 0 without trusted text.
    """
    is_condition = isinstance(trusted, Column)
    is_trusted = trusted if is_condition else lit(False)
    texts = docs.select(
        *alias_columns(text=sanitize_text(text_col), raw=lit(True), trusted=is_trusted)
    )
    if not is_condition:
        texts = texts.union(
            trusted.select(sanitize_text(text_col), lit(False), lit(True))
        )
    counts = (
        texts.select("raw", "trusted", _ngram_hashes(col("text")).alias("hashes"))
        # A plain explode would make Spark recompute the hashes to filter out empty arrays.
        .select("raw", "trusted", explode_outer("hashes").alias("hash"))
        .groupBy(pmod("hash", lit(num_buckets)).alias("bucket"))
        .agg(*alias_columns(target=count_if("trusted"), raw=count_if("raw")))
        .filter(col("bucket").isNotNull())
        .collect()
    )
    scale = sum(row.target for row in counts) / max(sum(row.raw for row in counts), 1)
    log_ratios = [0] * num_buckets
    for bucket, target_count, raw_count in counts:
        log_ratios[bucket] = round(
            UNITS_PER_NAT
            * math.log((target_count + prior) / (raw_count * scale + prior))
        )
    return log_ratios


def score_quality(
    docs: DataFrame,
    log_ratios: Sequence[int],
    min_score: float = -0.25,
    text_col: str = "text",
) -> DataFrame:
    """Add text statistics, a likelihood-ratio score and quality filter flags to each document.

    * ``n_words``, ``word_chars``, ``n_symbols``: counts of whitespace-separated words, their code
      points, and characters matching ``SYMBOL_PATTERN``.
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: words covered by an eight-word window that occurs more than once.
    * ``base_failed``: fewer than 20 words, or more than 30% of them repeated.
    * ``quality_score``: nats per n-gram. Text that is as likely in the trusted set as in the corpus
      scores about 0, so the default ``min_score`` is slightly negative.
    * ``kept``: the base rules pass and the score is at least ``min_score`` (inclusive).

    Null or empty text gets zero for every metric and is not kept. Rows are scored independently.
    """
    ratio_lookup = array_literal(log_ratios)

    def compute_score(hashes: Column) -> Column:
        total = aggregate(
            hashes,
            lit(0).cast("bigint"),
            lambda acc, ngram: acc + ratio_lookup[pmod(ngram, lit(len(log_ratios)))],
        )
        return total / greatest(size(hashes), lit(1)) / UNITS_PER_NAT

    def compute_metrics(text: Column, words: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        counts = {
            "n_words": size(words),
            "word_chars": F.length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items()),
            let(_ngram_hashes(text), compute_score).alias("quality_score"),
        )

    def measure_text(text: Column) -> Column:
        return let(
            regexp_extract_all(text, lit(WORD_PATTERN), 0),
            lambda words: compute_metrics(text, words),
        )

    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return (
        with_struct_fields(docs, let(sanitize_text(text_col), measure_text))
        .withColumn("base_failed", (col("n_words") < MIN_WORDS) | too_repetitive)
        .withColumn("kept", ~col("base_failed") & (col("quality_score") >= min_score))
    )


def _ngram_hashes(text: Column) -> Column:
    def append_bigrams(hashes: Column) -> Column:
        next_hashes = F.slice(hashes, 2, size(hashes))
        return concat(
            hashes,
            transform(next_hashes, lambda next_hash, i: xxhash64(hashes[i], next_hash)),
        )

    tokens = regexp_extract_all(text, lit(TOKEN_PATTERN), 0)
    return let(transform(tokens, lambda token: xxhash64(token)), append_bigrams)


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _filter_to_duplicate_keys(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the values whose key occurs more than once. Values must sort by that key first."""

    def filter_sorted(sorted_values: Column) -> Column:
        def has_duplicate_key(value: Column, i: Column) -> Column:
            return key(value).isin(
                key(get(sorted_values, i - 1)), key(get(sorted_values, i + 1))
            )

        return F.filter(sorted_values, has_duplicate_key)

    return let(sort_array(values), filter_sorted)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows.

    Hashing four words per window filters out almost all windows; the rest are compared in full.
    """

    def get_window(start: Column) -> Column:
        window_text = concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW))
        return struct(*alias_columns(words=window_text, at=start))

    def count_covered_words(starts: Column) -> Column:
        lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(lengths, lit(0), lambda acc, length: acc + length)

    def count_from_hashes(hashes: Column) -> Column:
        # Pack the hash into the upper 32 bits and the window's position into the lower 32 bits.
        packed = transform(
            hashes, lambda window_hash, start: shiftleft(window_hash, 32) + start
        )
        candidates = _filter_to_duplicate_keys(
            packed, lambda entry: shiftright(entry, 32)
        )
        windows = transform(
            candidates, lambda entry: get_window(pmod(entry, 1 << 32).cast("int"))
        )
        starts = sort_array(
            _filter_to_duplicate_keys(windows, lambda window: window["words"])["at"]
        )
        return when(
            _count_duplicates(hashes) > 0, let(starts, count_covered_words)
        ).otherwise(0)

    def compute_partial_hash(last_word: Column, start: Column) -> Column:
        return xxhash64(words[start], words[start + 2], words[start + 4], last_word)

    return let(
        transform(F.slice(words, REPEAT_WINDOW, size(words)), compute_partial_hash),
        count_from_hashes,
    )
