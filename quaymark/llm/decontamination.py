"""Detect and remove passages of training documents that overlap with benchmark items.

Executors build a suffix automaton for each block of items. Block size is bounded, so each
automaton can be broadcast and the corpus scanned without a shuffle. A multi-block benchmark
requires one pass per block, plus one join to merge the earlier results into the final pass.

Items and documents are normalised the same way: A to Z are lowercased, and a word is a run of
digits, lowercase ASCII letters and non-ASCII characters.
"""

import math
import pickle
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    flatten,
    lit,
    monotonically_increasing_id,
    octet_length,
    size,
    sort_array,
)

from quaymark.functions import alias_columns
from quaymark.llm import arrays, tasks
from quaymark.llm.suffix_automaton import BenchmarkItem, SuffixAutomaton
from quaymark.operators.reshape import union_by_name

WORD_BYTES_PATTERN = re.compile(rb"[0-9A-Za-z\x80-\xFF]+")
WORD_TEXT_PATTERN = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
# Translation table that lowercases word bytes and maps all other bytes to 0.
NORMALISATION_TABLE = bytes(
    bytes([byte]).lower()[0] if WORD_BYTES_PATTERN.match(bytes([byte])) else 0
    for byte in range(256)
)
UNKNOWN_WORD_ID = -1
FINDINGS_SCHEMA = (
    "n_words bigint, longest_match int, hit_words array<int>, item_ids array<string>"
)
# Result columns that accumulate across blocks.
ACCUMULATED_COLUMNS = ("longest_match", "hit_words", "item_ids")
SPANS_SCHEMA = "spans array<struct<start: int, end: int>>"


def decontaminate(
    docs_df: DataFrame,
    items_df: DataFrame,
    min_words: int = 10,
    item_coverage: float = 1.0,
    max_hit_share: float = 0.5,
    block_bytes: int = 2 << 20,
    text_column: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Remove matches of at least ``min_words`` words, or ``item_coverage`` of an item if shorter.

    ``items_df`` must have ``item_id`` and ``text`` columns. Adds these columns to every document:

    * ``n_words``, and ``longest_match``, the length of the longest word run shared with any item;
    * ``hit_words``, the positions of the words in qualifying matches, and ``n_hit``, their count;
    * ``item_ids``, the distinct ids of the matched items, sorted as strings;
    * ``spans``, the runs of hit words in code points, and ``clean_text``, the text without them;
    * ``kept``, false if the fraction of hit words exceeds ``max_hit_share``.

    Matching runs on the input text only; the cleaned text is not rescanned. Null text has no words
    and stays null. Items without words match nothing, matches of items with a null id are removed
    but not listed, and duplicate items count once. With no items, every document is clean.
    """
    if min_words < 1 or not 0 < item_coverage <= 1:
        raise ValueError(
            "min_words must be positive, and item_coverage above 0 and at most 1"
        )
    spark = docs_df.sparkSession
    indexes_df = _build_indexes(items_df, min_words, item_coverage, block_bytes)
    *earlier_blocks, last_block = (
        row.block for row in indexes_df.select("block").collect()
    )
    join_key = tasks.unique_column_name(docs_df, "key")
    cleaned_column = tasks.unique_column_name(docs_df, "cut_text")

    def scan_documents(df: DataFrame, block: int) -> DataFrame:
        index = pickle.loads(indexes_df.filter(col("block") == block).first()["index"])
        scan_fn = partial(
            _scan_block, spark.sparkContext.broadcast(index), block == last_block
        )
        schema = (
            f"{FINDINGS_SCHEMA}, {SPANS_SCHEMA}, {cleaned_column} string"
            if block == last_block
            else FINDINGS_SCHEMA
        )
        scan_udf = tasks.make_text_udf(spark, scan_fn, schema)
        return tasks.with_struct_fields(
            df, scan_udf(tasks.sanitize_text(text_column), *ACCUMULATED_COLUMNS)
        )

    initial_values = lit(0), array().cast("array<int>"), array().cast("array<string>")
    findings_df = docs_df.withColumns(dict(zip(ACCUMULATED_COLUMNS, initial_values)))
    if earlier_blocks:
        keyed_df = findings_df.withColumn(
            join_key, tasks.document_key(id_column, text_column)
        )
        block_results = (
            tasks.materialize(
                scan_documents(keyed_df, block).select(join_key, *ACCUMULATED_COLUMNS),
                "matches",
            )
            for block in earlier_blocks
        )
        array_aggs = (
            sort_array(array_distinct(flatten(collect_set(name))))
            for name in ACCUMULATED_COLUMNS[1:]
        )
        merged_df = (
            union_by_name(*block_results)
            .groupBy(join_key)
            .agg(F.max("longest_match"), *array_aggs)
            .toDF(join_key, *ACCUMULATED_COLUMNS)
        )
        findings_df = (
            keyed_df.drop(*ACCUMULATED_COLUMNS)
            .join(merged_df.hint("shuffle_hash"), join_key)
            .drop(join_key)
        )
    return (
        scan_documents(findings_df, last_block)
        .withColumn("n_hit", size("hit_words").cast("bigint"))
        .withColumn("clean_text", coalesce(cleaned_column, text_column))
        .withColumn("kept", col("n_hit") <= max_hit_share * col("n_words"))
        .drop(cleaned_column)
    )


def _build_indexes(
    items_df: DataFrame, min_words: int, coverage: float, block_bytes: int
) -> DataFrame:
    """Materialize one pickled ``index`` per ``block`` of items. Empty input yields one block."""

    def build_partition_indexes(batches: tasks.Batches) -> Iterator[tasks.ColumnValues]:
        for block in _iter_item_blocks(batches, block_bytes):
            yield [[pickle.dumps(_ItemIndex(block, min_words, coverage))]]

    items_df = items_df.select(
        *alias_columns(
            name=col("item_id").cast("string"), text=tasks.sanitize_text("text")
        )
    )
    items_df = items_df.union(items_df.sparkSession.sql("SELECT NULL, ''"))
    # Allow 10% headroom so that unevenly filled partitions do not need a second block.
    num_partitions = (
        int(1.1 * items_df.agg(F.sum(octet_length("text"))).first()[0] / block_bytes)
        + 1
    )
    indexes_df = tasks.map_batches(
        items_df.repartition(num_partitions), build_partition_indexes, "index binary"
    )
    return tasks.materialize(
        indexes_df.withColumn("block", monotonically_increasing_id()), "automata"
    )


def _iter_item_blocks(
    batches: tasks.Batches, block_bytes: int
) -> Iterator[list[tuple[str | None, bytes]]]:
    """Yield a partition's items in blocks of up to ``block_bytes``, or of one oversized item."""
    block, buffered_bytes = [], 0
    for batch in batches:
        texts = batch["text"].cast(pa.binary()).to_pylist()
        for item_id, text in zip(batch["name"].to_pylist(), texts):
            if block and buffered_bytes + len(text) > block_bytes:
                yield block
                block, buffered_bytes = [], 0
            if text:
                block.append((item_id, text))
                buffered_bytes += len(text)
    yield block


class _ItemIndex:
    """Suffix automaton and word vocabulary for one block of benchmark items."""

    def __init__(
        self, block: Sequence[tuple[str | None, bytes]], min_words: int, coverage: float
    ):
        word_ids: dict[bytes, int] = {}
        items = []
        for item_id, text in block:
            tokens = [
                word_ids.setdefault(word, len(word_ids))
                for word in WORD_BYTES_PATTERN.findall(text.lower())
            ]
            items.append(
                BenchmarkItem(
                    item_id, tokens, min(min_words, math.ceil(coverage * len(tokens)))
                )
            )
        self.automaton = SuffixAutomaton(items)
        self.words = pa.array(list(word_ids), pa.large_binary())
        bigrams = {
            (left << 32) + right
            for item in items
            for left, right in pairwise(item.tokens)
        }
        self.pairs = pa.array(list(bigrams), pa.int64())
        self.lone_words = np.array(
            [token for item in items if item.window == 1 for token in item.tokens]
        )

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize the texts into a flat array of word ids and each text's offset in that array."""
        data, offsets = arrays.flatten_to_bytes(texts)
        data = np.frombuffer(data.tobytes().translate(NORMALISATION_TABLE), np.uint8)
        data = np.insert(data, offsets[1:], 0)
        starts, ends = arrays.find_true_runs(data != 0)
        word_offsets = np.append(0, np.cumsum(ends - starts))
        word_bytes = data.tobytes().replace(b"\0", b"")
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(word_bytes)]
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
        tokens = (
            pc.index_in(words, self.words)
            .fill_null(UNKNOWN_WORD_ID)
            .to_numpy()
            .astype(np.int64)
        )
        return tokens, np.searchsorted(starts, offsets + np.arange(len(offsets)))

    def worth_streaming(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the candidate word positions to scan, with -1 wherever the automaton resets.

        A match can only extend across a bigram that occurs in some item. A word outside such
        bigrams is at most a single-word match, which can be detected without the automaton.
        """
        ends_bigram = np.zeros(len(tokens) + 1, bool)
        pair_starts = np.flatnonzero(
            (tokens[:-1] != UNKNOWN_WORD_ID) & (tokens[1:] != UNKNOWN_WORD_ID)
        )
        ends_bigram[pair_starts + 1] = pc.is_in(
            (tokens[pair_starts] << 32) + tokens[pair_starts + 1], self.pairs
        )
        ends_bigram[offsets] = False
        positions = np.flatnonzero(
            ends_bigram[:-1] | ends_bigram[1:] | np.isin(tokens, self.lone_words)
        )
        return np.insert(positions, np.flatnonzero(~ends_bigram[positions]), -1)


def _scan_block(
    shared: Broadcast,
    is_last_block: bool,
    texts: pa.Array,
    prev_longest_match: pa.Array,
    prev_hit_words: pa.Array,
    prev_item_ids: pa.Array,
) -> tasks.ColumnValues:
    """Merge one block's matches into earlier findings. On the last block, remove matched spans."""
    index: _ItemIndex = shared.value
    automaton = index.automaton
    tokens, offsets = index.tokens(texts)
    positions = index.worth_streaming(tokens, offsets)
    row_indices = np.searchsorted(offsets, positions, "right") - 1
    steps = automaton.stream(np.append(tokens, UNKNOWN_WORD_ID)[positions].tolist())
    steps = np.fromiter(
        steps, [("state", np.int64), ("matched", np.int64)], len(positions)
    )

    known_word_counts = np.diff(
        np.searchsorted(np.flatnonzero(tokens != UNKNOWN_WORD_ID), offsets)
    )
    longest_match = np.maximum(
        prev_longest_match.to_numpy(), np.minimum(known_word_counts, 1)
    )
    np.maximum.at(longest_match, row_indices, steps["matched"])

    hit_mask = np.zeros(len(tokens), bool)
    windows_by_row = defaultdict(set)
    for step in np.flatnonzero(steps["matched"] >= automaton.shortest_window):
        for state, length in automaton.windows_ending(*steps[step].item()):
            hit_mask[positions[step] - length + 1 : positions[step] + 1] = True
            windows_by_row[row_indices[step]].add((state, length))
    hit_words = prev_hit_words.to_pylist()
    item_ids = prev_item_ids.to_pylist()
    for row, windows in windows_by_row.items():
        row_hits = np.flatnonzero(hit_mask[offsets[row] : offsets[row + 1]])
        hit_words[row] = sorted({*hit_words[row], *row_hits.tolist()})
        matched_ids = (automaton.windows[state][length] for state, length in windows)
        item_ids[row] = sorted(set(item_ids[row]).union(*matched_ids) - {None})

    findings = [np.diff(offsets), longest_match, hit_words, item_ids]
    if not is_last_block:
        return findings
    removal_results = (
        _remove_matched_spans(text.as_py(), hits) if hits else ([], None)
        for text, hits in zip(texts, hit_words)
    )
    return [*findings, *zip(*removal_results)]


def _remove_matched_spans(
    text: str, hit_words: list[int]
) -> tuple[list[tuple[int, int]], str]:
    """Return the code point spans of consecutive hit words, and the text with them removed."""
    word_spans = [word.span() for word in WORD_TEXT_PATTERN.finditer(text)]
    starts, ends = arrays.find_true_runs(np.bincount(hit_words) > 0)
    spans = [
        (word_spans[start][0], word_spans[end - 1][1])
        for start, end in zip(starts, ends)
    ]
    gaps = pairwise([(0, 0), *spans, (len(text), len(text))])
    return spans, "".join(
        text[prev_span[1] : next_span[0]] for prev_span, next_span in gaps
    )
