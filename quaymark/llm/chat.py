"""Convert a multi-party conversation into one training example per participant.

In each example, the participant's turns take the assistant role and contribute to the loss; other
participants are named users. Turns are rendered as ``<|im_start|>role name=...``, a newline, the
content, ``<|im_end|>`` and a newline. The two special tokens get the first ids after the
vocabulary. The same strings inside a turn are tokenized as plain text, so content cannot inject a
turn boundary into the token ids.
"""

from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain, count

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from quaymark.functions import alias_columns
from quaymark.llm import tasks
from quaymark.llm.tokenization import Vocabulary, broadcast_vocabulary
from quaymark.operators.joins import broadcast_if_small

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
SYSTEM, UNKNOWN = "system", "unknown"
CHARACTERS_PER_BATCH = 1 << 20
EXAMPLE_SCHEMA = (
    "participant string, n_turns int, text string, loss_spans array<struct<start: int, end: int>>, "
    "input_ids array<int>, loss_mask array<boolean>"
)


def build_participant_examples(
    turns_df: DataFrame,
    segment_turns: int = 512,
    segment_bytes: int = 1 << 20,
    tokenizer_file: str | None = None,
    conversation: str = "conv_id",
    order: str = "turn",
    speaker: str = "role",
    text: str = "text",
) -> DataFrame:
    """Build one example per conversation, ``segment`` and ``participant`` in that segment.

    Each row has ``n_turns``, the rendered ``text`` with its ``loss_spans`` in code points, and
    ``input_ids`` with their ``loss_mask``. The loss covers the content and end token of the
    participant's turns. The ``system`` speaker keeps its role and is not a participant.

    Long conversations are segmented so that no task collects one in full. Each turn counts towards
    the ``segment_bytes`` budget with its byte size, or ``segment_bytes / segment_turns`` if larger,
    and belongs entirely to the segment in which it starts. Segments are numbered from 0, and a
    conversation that fits in one is never split, regardless of its turn numbers.

    Turns with the same number, including duplicate rows, are all kept and sorted by speaker and
    text within a segment; null turn numbers sort last. A null speaker becomes ``unknown``, null
    text becomes empty, and rows with a null id form one conversation. A system-only segment
    produces one row with a null participant and no loss. Empty input produces no rows, and other
    input columns are dropped.
    """
    if min(segment_turns, segment_bytes) < 1:
        raise ValueError("a segment must hold at least one turn and one byte")
    vocabulary = broadcast_vocabulary(turns_df.sparkSession, tokenizer_file)
    normalised_df = turns_df.select(
        *alias_columns(
            id=conversation,
            number=coalesce(col(order).cast("bigint"), lit(np.iinfo(np.int64).max)),
            speaker=tasks.sanitize_text(
                coalesce(col(speaker).cast("string"), lit(UNKNOWN))
            ),
            content=tasks.sanitize_text(text),
        )
    )
    turn_struct = struct("number", "speaker", "content")
    segments_df = (
        _with_segments(normalised_df, segment_turns, segment_bytes)
        .groupBy("id", "segment")
        .agg(sort_array(collect_list(turn_struct)).alias("turns"))
        .select(
            "id",
            "segment",
            *alias_columns(speakers="turns.speaker", contents="turns.content"),
        )
    )

    def render_examples(batches: tasks.Batches) -> Iterator[tasks.ColumnValues]:
        template = _ChatTemplate(vocabulary.value)
        examples = []
        buffered_chars = 0
        for batch in batches:
            for row in zip(*batch.columns):
                conversation_id, segment, speakers, contents = (
                    value.as_py() for value in row
                )
                for example in template.examples(speakers, contents):
                    examples.append((conversation_id, segment, *example))
                    buffered_chars += sum(map(len, contents)) + len(contents) * len(
                        TURN_START + TURN_END
                    )
                    if buffered_chars > CHARACTERS_PER_BATCH:
                        yield list(zip(*examples))
                        examples, buffered_chars = [], 0
        if examples:
            yield list(zip(*examples))

    key_schema = ", ".join(f"{name} {dtype}" for name, dtype in segments_df.dtypes[:2])
    examples_df = tasks.map_batches(
        segments_df, render_examples, f"{key_schema}, {EXAMPLE_SCHEMA}"
    )
    return examples_df.withColumnRenamed("id", conversation)


def _with_segments(
    turns_df: DataFrame, segment_turns: int, segment_bytes: int
) -> DataFrame:
    """Add a ``segment`` column. Only conversations that exceed one segment need sorting."""
    capacity = segment_turns * segment_bytes
    scaled_size = (
        octet_length("content").cast("bigint") + octet_length("speaker")
    ) * segment_turns
    weight = least(greatest(scaled_size, lit(segment_bytes)), lit(capacity))
    # Wrap the id in a struct to make the join key null-safe.
    weighted_df = turns_df.withColumns({"key": struct("id"), "weight": weight})
    oversized_df = (
        weighted_df.groupBy("key")
        .agg(F.sum("weight").alias("total"))
        .filter(col("total") > capacity)
    )
    oversized_df = broadcast_if_small(
        tasks.materialize(oversized_df.select("key"), "long-conversations")
    )

    unsplit_df = weighted_df.join(oversized_df, "key", "left_anti").select(
        *turns_df.columns, lit(0).alias("segment")
    )
    split_df = _with_preceding_weight(
        weighted_df.join(oversized_df, "key", "left_semi")
    )
    return unsplit_df.union(
        split_df.select(*turns_df.columns, expr(f"before DIV {capacity}"))
    )


def _with_preceding_weight(turns_df: DataFrame) -> DataFrame:
    """Add ``before``, the total weight of a conversation's earlier turns, via range partitions."""
    sort_columns = ("number", "speaker", "text_hash", "row")
    tiebreakers = {
        "text_hash": xxhash64("content"),
        "row": monotonically_increasing_id(),
    }
    # Row ids spread duplicates across partitions. Materialize to keep the ids and ranges stable.
    turns_df = tasks.materialize(turns_df.withColumns(tiebreakers), "long-turns")
    partitioned_df = turns_df.repartitionByRange("key", *sort_columns).withColumn(
        "range", spark_partition_id()
    )
    partitioned_df = tasks.materialize(partitioned_df, "turn-ranges")

    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)
    partition_offset = F.sum("weight").over(
        preceding_window.partitionBy("key").orderBy("range")
    )
    local_prefix_sum = F.sum("weight").over(
        preceding_window.partitionBy("key", "range").orderBy(*sort_columns)
    )
    totals_df = partitioned_df.groupBy("key", "range").agg(
        F.sum("weight").alias("weight")
    )
    offsets_df = totals_df.select(
        "key", "range", zeroifnull(partition_offset).alias("start")
    )
    preceding_weight = col("start") + zeroifnull(local_prefix_sum)
    return partitioned_df.join(offsets_df, ["key", "range"]).withColumn(
        "before", preceding_weight
    )


class _ChatTemplate:
    """Renders turns as text and token ids, tokenizing each turn once for all participants."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.start_id = np.array([vocabulary.size])
        self.end_id = np.array([vocabulary.size + 1])
        self.heading_ids = lru_cache(1 << 12)(self._ids)

    def examples(self, speakers: list[str], contents: list[str]) -> Iterator[tuple]:
        content_ids = [
            np.append(self._ids(content), self.end_id) for content in contents
        ]
        user_headers = _build_user_headers(sorted(set(speakers) - {SYSTEM}))
        for participant in user_headers or [None]:
            roles = {**user_headers, SYSTEM: SYSTEM, participant: "assistant"}
            text_parts, id_parts, loss_flags = [], [], []
            for speaker, content, token_ids in zip(speakers, contents, content_ids):
                header = f"{roles[speaker]}\n"
                text_parts += [TURN_START, header, content + TURN_END, "\n"]
                id_parts += [
                    self.start_id,
                    self.heading_ids(header),
                    token_ids,
                    self.heading_ids("\n"),
                ]
                loss_flags += [False, False, speaker == participant, False]
            offsets = [0, *accumulate(map(len, text_parts))]
            loss_spans = [
                (offsets[i], offsets[i + 1])
                for i, has_loss in enumerate(loss_flags)
                if has_loss
            ]
            loss_mask = np.repeat(loss_flags, [len(part) for part in id_parts])
            input_ids = np.concatenate(id_parts).astype(np.int32)
            yield participant, len(speakers), "".join(
                text_parts
            ), loss_spans, input_ids, loss_mask

    def _ids(self, text: str) -> np.ndarray:
        return self.vocabulary.encode(text, read_special=False)


def _build_user_headers(speakers: list[str]) -> dict[str, str]:
    """Map speakers to user headers, replacing whitespace with ``_`` and numbering name collisions."""
    speaker_by_name = {}
    for speaker in speakers:
        name = "_".join(speaker.split()) or UNKNOWN
        candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
        speaker_by_name[
            next(
                candidate
                for candidate in candidates
                if candidate not in speaker_by_name
            )
        ] = speaker
    return {speaker: f"user name={name}" for name, speaker in speaker_by_name.items()}
