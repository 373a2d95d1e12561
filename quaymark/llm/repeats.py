"""Exact substring deduplication across a corpus, using sharded suffix arrays.

A suffix array over the whole corpus does not fit in one task, and arbitrary sharding would miss
duplicates that cross shards. The corpus is therefore partitioned by content:

1. Assign each window an anchor (a minimizer): the minimum hash of its fixed-length substrings.
   Identical windows have the same anchor. Consecutive windows that share an anchor form a segment.
2. Discard segments whose anchor occurs only once, as they cannot contain a duplicate. Extract the
   rest, collapse identical segments into one row with a count, and partition them by anchor.
3. Build a suffix array per shard. Identical windows are adjacent in it and are detected from the
   longest common prefix (LCP) lengths.

Hot anchors that are too frequent for one shard are salted across several. Each shard finds its
local duplicates and forwards one instance of every window, and these are searched recursively with
longer anchors. The longest anchor is the full window, so no group stays skewed and no duplicate is
missed.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    desc,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from quaymark.functions import let, alias_columns
from quaymark.llm import arrays, tasks
from quaymark.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from quaymark.operators.joins import HOT_KEY_SAMPLE_FRACTION, broadcast_if_small

# Segments are split after this many windows. Only periodic text keeps the same anchor for longer.
SEGMENT_WINDOWS = 512
ANCHOR_SLICE_BYTES = 1 << 17
COMMON_ANCHORS = 2_000
# An anchor is hot if its segments exceed 1 / ANCHORS_PER_SHARD of a shard.
ANCHORS_PER_SHARD = 8
# A byte that never occurs in valid UTF-8.
SEPARATOR = 0xFF


def remove_repeats(
    docs: DataFrame,
    window: int = 200,
    shard_bytes: int = 1 << 20,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that occurs more than once.

    All occurrences are removed, whether they are in different rows, in the same text or
    overlapping. Adds ``n_bytes``, ``removed`` (maximal spans, as byte offsets with exclusive ends),
    ``kept_bytes``, and ``kept_text``, where partially removed characters become U+FFFD.

    Null texts and texts shorter than the window are unchanged. Duplicate rows count as repeats of
    each other. The id is only used to distribute copies across tasks, so it may be null or
    non-unique.
    """
    if window < 1:
        raise ValueError("the window must have at least one byte")
    content = tasks.sanitize_text(text).cast("binary")
    key_col = tasks.unique_column_name(docs, "key")
    spans_col = tasks.unique_column_name(docs, "spans")
    keyed_docs = docs.withColumn(key_col, tasks.document_key(doc_id, text))
    texts = keyed_docs.select(
        *alias_columns(key=key_col, content=content, copies=lit(1).cast("bigint"))
    )
    anchor_lengths = sorted({max(window * quarters // 4, 1) for quarters in (1, 3, 4)})
    spans_by_doc = (
        _find_repeated_spans(texts, window, anchor_lengths, shard_bytes)
        .groupBy(col("key").alias(key_col))
        .agg(collect_set(struct("start", "end")).alias(spans_col))
    )

    def build_result_struct(removed_spans: Column) -> Column:
        kept_bytes = let(
            content, lambda doc_bytes: _remove_spans(doc_bytes, removed_spans)
        )
        n_bytes = F.length(content).cast("bigint")
        return struct(
            *alias_columns(
                n_bytes=n_bytes, removed=removed_spans, kept_bytes=kept_bytes
            )
        )

    joined = keyed_docs.join(spans_by_doc.hint("shuffle_hash"), key_col, "left")
    merged_spans = let(coalesce(spans_col, array()), _merge_spans)
    result = tasks.with_struct_fields(
        joined, let(merged_spans, build_result_struct)
    ).drop(key_col, spans_col)
    return result.withColumn("kept_text", tasks.sanitize_text("kept_bytes"))


def _find_repeated_spans(
    texts: DataFrame, window: int, anchor_lengths: Sequence[int], shard_bytes: int
) -> DataFrame:
    """Return (key, start, end) spans of repeated windows, given (key, content, copies) rows."""
    anchor_length, *remaining_lengths = anchor_lengths
    occurrences = tasks.materialize(
        _find_candidate_segments(texts, window, anchor_length), "occurrences"
    )
    segments = tasks.materialize(
        occurrences.groupBy("anchor", "content")
        .agg(F.sum("copies").alias("copies"))
        .withColumns(
            {"key": tasks.digest(col("content")), "size": F.length("content")}
        ),
        "segments",
    )
    n_salt_buckets = ceil(F.sum("size") * ANCHORS_PER_SHARD / shard_bytes).alias(
        "parts"
    )
    hot_anchors = (
        segments.groupBy("anchor")
        .agg(n_salt_buckets)
        .filter((col("parts") > 1) & lit(bool(remaining_lengths)))
    )
    segments = segments.join(
        broadcast_if_small(tasks.materialize(hot_anchors, "hot-anchors")),
        "anchor",
        "left",
    )
    shard_spans = tasks.materialize(
        _search_shards(segments, window, shard_bytes), "spans"
    )

    repeated_spans = shard_spans.filter(isnull("content")).select(
        "segment", "start", "end"
    )
    forwarded_spans = shard_spans.filter(isnotnull("content"))
    if not forwarded_spans.isEmpty():
        location = struct("segment", col("start").alias("at"))
        forwarded_texts = forwarded_spans.select(
            "content", *alias_columns(key=location, copies=lit(1).cast("bigint"))
        )
        cross_shard_spans = _find_repeated_spans(
            forwarded_texts, window, remaining_lengths, shard_bytes
        )
        repeated_spans = repeated_spans.union(
            cross_shard_spans.select("key.segment", *_shift_span(col("key.at")))
        )
    return occurrences.join(repeated_spans, "segment").select(
        "key", *_shift_span(col("at"))
    )


def _shift_span(offset: Column) -> list[Column]:
    return alias_columns(start=offset + col("start"), end=offset + col("end"))


def _find_candidate_segments(
    texts: DataFrame, window: int, anchor_length: int
) -> DataFrame:
    """Extract the segments whose anchor occurs more than once."""
    key_type = texts.schema["key"].dataType.simpleString()

    def compute_anchors(df: DataFrame, common_anchors: pa.ChunkedArray) -> DataFrame:
        def segment_batches(batches: tasks.Batches) -> Iterator[tasks.ColumnValues]:
            for batch in tasks.slice_batches(batches, "content", ANCHOR_SLICE_BYTES):
                rows, anchors, *location, is_periodic = _split_into_segments(
                    batch["content"], window, anchor_length
                )
                is_shared = is_periodic | (batch["copies"].to_numpy()[rows] > 1)
                yield batch["key"].take(rows), anchors, *location, is_shared, pc.is_in(
                    anchors, common_anchors
                )

        segment_schema = (
            "anchor bigint, at int, size int, shared boolean, is_common boolean"
        )
        return tasks.map_batches(
            df, segment_batches, f"key {key_type}, {segment_schema}"
        )

    # Anchors seen twice in the sample are known to repeat, so they can be salted to avoid skew.
    sampled_anchors = compute_anchors(
        texts.sample(HOT_KEY_SAMPLE_FRACTION, seed=0), pa.chunked_array([], pa.int64())
    )
    anchor_counts = sampled_anchors.groupBy("anchor").count().filter(col("count") > 1)
    common_anchors = (
        anchor_counts.orderBy(desc("count")).limit(COMMON_ANCHORS).toArrow()["anchor"]
    )
    window_spec = Window.partitionBy(
        "anchor", when(col("is_common"), F.hash("key", "at"))
    )
    candidate_locations = (
        compute_anchors(texts, common_anchors)
        .withColumn("met", count("*").over(window_spec))
        .filter(col("shared") | col("is_common") | (col("met") > 1))
        .groupBy("key")
        .agg(collect_set(struct("anchor", "at", "size")).alias("places"))
    )

    def extract_segments(content: Column) -> Column:
        return transform(
            "places",
            lambda location: location.withField(
                "content", content.substr(location.at + 1, location["size"])
            ),
        )

    return (
        texts.join(candidate_locations.hint("shuffle_hash"), "key")
        .select("key", "copies", inline(let(col("content"), extract_segments)))
        .withColumn("segment", tasks.digest(col("content")))
    )


def _split_into_segments(
    texts: pa.Array, window: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's row, anchor, offset and size, and whether its anchor repeats in it."""
    content, offsets = arrays.flatten_to_bytes(texts)
    hashes = _substring_hashes(
        np.append(content, np.zeros(window, np.uint8)), anchor_length
    )
    hashes_per_window = window - anchor_length + 1
    min_hashes, width = hashes, 1
    while width < hashes_per_window:
        step = min(width, hashes_per_window - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step

    run_bounds = np.union1d(arrays.find_run_starts(min_hashes), offsets)
    rows = np.searchsorted(offsets, run_bounds[:-1], "right") - 1
    ends = np.minimum(run_bounds[1:], offsets[rows + 1] - window + 1)
    segments_per_run = np.maximum(-((run_bounds[:-1] - ends) // SEGMENT_WINDOWS), 0)
    run_ids = np.repeat(np.arange(len(segments_per_run)), segments_per_run)
    starts = run_bounds[run_ids] + SEGMENT_WINDOWS * arrays.concat_ranges(
        np.zeros_like(segments_per_run), segments_per_run
    )
    ends = np.minimum(ends[run_ids], starts + SEGMENT_WINDOWS)
    windows_ending_in_anchor = np.flatnonzero(
        hashes[hashes_per_window - 1 :] == min_hashes
    )
    is_periodic = np.searchsorted(
        windows_ending_in_anchor, starts, "right"
    ) < np.searchsorted(windows_ending_in_anchor, ends)
    segment_offsets = starts - offsets[rows[run_ids]]
    sizes = ends - starts + window - 1
    return (
        rows[run_ids],
        min_hashes[starts].view(np.int64),
        segment_offsets,
        sizes,
        is_periodic,
    )


def _substring_hashes(content: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes by repeatedly doubling the hashed width."""
    width = min(length, 8)
    hashes = arrays.sliding_uint64_view(content)[: len(content) - width + 1] << (
        64 - 8 * width
    )
    while width < length:
        step = min(width, length - width)
        hashes = arrays.mix64(hashes[:-step]) + hashes[step:]
        width = width + step
    return arrays.mix64(hashes)


def _search_shards(segments: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    """Return repeated spans (null ``content``) and spans to forward (non-null ``content``)."""

    def search_partition(batches: tasks.Batches) -> Iterator[tasks.ColumnValues]:
        for shard in tasks.align_batches_to_groups(
            tasks.slice_batches(batches, "content", shard_bytes), "group"
        ):
            yield from _search_shard(shard, window)

    salted_key = xxhash64("anchor", pmod(F.hash("key"), "parts"))
    shards = (
        segments.select(
            "key",
            "content",
            "copies",
            *alias_columns(group=salted_key, split=isnotnull("parts")),
        )
        .repartition("group")
        .sortWithinPartitions("group")
    )
    return tasks.map_batches(
        shards, search_partition, "segment binary, start int, end int, content binary"
    )


def _search_shard(shard: pa.RecordBatch, window: int) -> Iterator[tasks.ColumnValues]:
    """Yield a shard's repeated spans, then the hot-anchor spans to forward to the next pass.

    A window is repeated if the suffixes that start with it have a total copy count of at least two.
    """
    content, offsets = arrays.flatten_to_bytes(shard["content"])
    windows_per_segment = np.diff(offsets) - window + 1
    content = np.insert(content, offsets[1:], SEPARATOR)
    offsets = offsets + np.arange(len(offsets))
    suffix_array = build_suffix_array(content)
    window_ids = np.empty(len(content), np.int64)
    window_ids[suffix_array] = np.cumsum(
        (compute_permuted_lcp(content, suffix_array) < window)[suffix_array]
    )
    window_starts = arrays.concat_ranges(offsets[:-1], windows_per_segment)
    window_ids = window_ids[window_starts]

    def build_spans(
        selected_starts: np.ndarray, with_content: bool
    ) -> tasks.ColumnValues:
        starts, ends = arrays.find_true_runs(np.bincount(selected_starts) > 0)
        rows, ends = np.searchsorted(offsets, starts, "right") - 1, ends + window - 1
        span_contents = [
            content[start:end].tobytes() if with_content else None
            for start, end in zip(starts, ends)
        ]
        return (
            shard["key"].take(rows),
            starts - offsets[rows],
            ends - offsets[rows],
            span_contents,
        )

    occurrence_counts = np.bincount(
        window_ids, np.repeat(shard["copies"].to_numpy(), windows_per_segment)
    )
    yield build_spans(
        window_starts[occurrence_counts[window_ids] > 1], with_content=False
    )
    is_salted = np.repeat(
        shard["split"].to_numpy(zero_copy_only=False), windows_per_segment
    )
    yield build_spans(
        window_starts[is_salted][
            np.unique(window_ids[is_salted], return_index=True)[1]
        ],
        with_content=True,
    )


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. A gap occurs where every started span has ended."""

    def merge_sorted_bounds(starts: Column, ends: Column) -> Column:
        def has_gap_before(index: Column) -> Column:
            return coalesce(get(ends, index - 1) < get(starts, index), lit(True))

        merged_starts = F.filter(starts, lambda _, index: has_gap_before(index))
        merged_ends = F.filter(ends, lambda _, index: has_gap_before(index + 1))
        return zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: struct(*alias_columns(start=start, end=end)),
        )

    starts, ends = (sort_array(spans[field]) for field in ("start", "end"))
    return let(
        starts,
        lambda sorted_starts: let(
            ends, lambda sorted_ends: merge_sorted_bounds(sorted_starts, sorted_ends)
        ),
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    kept_chunks = zip_with(
        array_prepend(spans["end"], 0),
        array_append(spans["start"], F.length(content)),
        lambda start, end: content.substr(start + 1, end - start).cast("string"),
    )
    return concat_ws("", kept_chunks).cast("binary")
