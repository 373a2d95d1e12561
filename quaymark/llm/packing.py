"""Pack documents into fixed-length training sequences with little padding.

``tokenize_and_chunk`` splits documents into token chunks, ``assign_chunks_to_sequences`` assigns
each chunk to a sequence, and ``assemble_sequences`` builds the sequences. Only the length histogram
is collected to the driver. The resulting packing plan is broadcast, and each chunk is matched to a
slot by its rank among chunks of the same length.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from quaymark.functions import alias_columns
from quaymark.llm import arrays, tasks
from quaymark.llm.packing_plan import PackingPlan, plan_sequences
from quaymark.llm.tokenization import broadcast_vocabulary

CONTEXT_LENGTH = 1024
TOKEN_ID_DTYPE = np.dtype("<u4")
BUCKETS_PER_PARTITION = 4


def tokenize_and_chunk(
    docs: DataFrame,
    window: int = CONTEXT_LENGTH,
    eos_id: int = 0,
    tokenizer_file: str | None = None,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it into full windows and a remainder.

    Each chunk has the document ID, ``start`` (its token offset in the document), ``length``,
    ``doc_tokens``, and ``ids`` as little-endian unsigned 32-bit integers; other columns are
    dropped. A null or empty text produces one chunk containing only ``eos_id``. Rows with null or
    duplicate IDs are processed like any other.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_file)

    def chunk_partition(batches: tasks.Batches) -> Iterator[tasks.ColumnValues]:
        for batch in tasks.slice_batches(batches, "text"):
            encoded = [
                vocabulary.value.encode(doc_text)
                for doc_text in batch["text"].to_pylist()
            ]
            doc_lengths = np.array([len(ids) + 1 for ids in encoded])
            ids = np.insert(
                np.concatenate(encoded), np.cumsum(doc_lengths - 1), eos_id
            ).astype(TOKEN_ID_DTYPE)
            chunk_counts = -(-doc_lengths // window)
            doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
            starts = window * arrays.concat_ranges(
                np.zeros_like(chunk_counts), chunk_counts
            )
            lengths = np.minimum(doc_lengths[doc_indices] - starts, window)
            chunks = [
                chunk.tobytes() for chunk in np.split(ids, np.cumsum(lengths)[:-1])
            ]
            yield batch["id"].take(doc_indices), starts, lengths, doc_lengths[
                doc_indices
            ], chunks

    texts = docs.select(*alias_columns(id=doc_id, text=tasks.sanitize_text(text)))
    id_type = texts.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, start bigint, length bigint, doc_tokens bigint, ids binary"
    return tasks.map_batches(texts, chunk_partition, schema).withColumnRenamed(
        "id", doc_id
    )


def assign_chunks_to_sequences(
    chunks: DataFrame, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` between 1 and ``window``.

    Sequence IDs start at 0, and the chunks in each sequence are contiguous from offset 0.
    Chunks of equal length are interchangeable, so which ones are packed together depends on input
    order. Raises ``ValueError`` if any length is null or out of range.
    """
    spark = chunks.sparkSession
    row_id_col, bucket_col, rank_col, slot_col = (
        tasks.unique_column_name(chunks, n) for n in ("row", "lane", "rank", "slot")
    )
    chunks = tasks.materialize(
        chunks.withColumn(row_id_col, monotonically_increasing_id()), "pieces"
    )
    valid_length = when(col("length").between(1, window), col("length"))
    counts = dict(chunks.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length between 1 and {window}")
    histogram = np.array([counts.get(length, 0) for length in range(window + 1)])

    # Salt each length into buckets to avoid skew when ranking: about half of chunks are full size.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target_bucket_size = max(histogram.sum(), 1) / (
        BUCKETS_PER_PARTITION * num_partitions
    )
    buckets_per_length = tasks.array_literal(
        [math.ceil(count / target_bucket_size) for count in histogram]
    )
    chunks = chunks.withColumn(
        bucket_col, pmod(xxhash64(row_id_col), buckets_per_length[col("length")])
    )
    bucket_sizes = sorted(chunks.groupBy("length", bucket_col).count().collect())
    rank_offsets = _create_broadcast_table(
        spark, _iter_rank_offsets(bucket_sizes), "length", bucket_col, rank_col
    )
    rank_in_bucket = (
        row_number().over(Window.partitionBy("length", bucket_col).orderBy(row_id_col))
        - 1
    )
    ranked = chunks.join(rank_offsets, ["length", bucket_col]).withColumn(
        rank_col, col(rank_col) + rank_in_bucket
    )

    fields = ("first_rank", "end_rank", "first_sequence", "offset")
    slots = _create_broadcast_table(
        spark, _iter_plan_slots(plan_sequences(histogram)), "length", *fields
    )
    slots = slots.select("length", struct(*fields).alias(slot_col))
    slot, rank = col(slot_col), col(rank_col)
    return (
        ranked.join(slots, "length")
        .filter((slot.first_rank <= rank) & (rank < slot.end_rank))
        .withColumn("sequence_id", slot.first_sequence + rank - slot.first_rank)
        .withColumn("offset", slot.offset)
        .drop(row_id_col, bucket_col, rank_col, slot_col)
    )


def assemble_sequences(
    assigned_chunks: DataFrame, window: int = CONTEXT_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, chunk ``offsets`` and concatenated ``ids``.

    Token IDs use the same binary encoding as chunks, and are padded to ``window`` unless the token
    count is already a power of two.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "ids")))
    sequences = assigned_chunks.groupBy("sequence_id").agg(
        *alias_columns(n_tokens=F.sum("length"), pieces=sorted_chunks)
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window)
    padding = lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    padded_ids = rpad(
        concatenated_ids, (TOKEN_ID_DTYPE.itemsize * padded_length).cast("int"), padding
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        *alias_columns(offsets="pieces.offset", ids=padded_ids),
    )


def _iter_rank_offsets(
    bucket_sizes: Iterable[tuple[int, int, int]],
) -> Iterator[tuple[int, ...]]:
    next_rank = Counter()
    for length, bucket, size in bucket_sizes:
        yield length, bucket, next_rank[length]
        next_rank[length] += size


def _iter_plan_slots(plan: PackingPlan) -> Iterator[tuple[int, ...]]:
    """Yield (length, first_rank, end_rank, first_sequence, offset) for each slot in the plan."""
    next_rank, first_sequence = Counter(), 0
    for lengths, repeats in plan.items():
        offset = 0
        for length in lengths:
            yield length, next_rank[length], next_rank[
                length
            ] + repeats, first_sequence, offset
            next_rank[length] += repeats
            offset += length
        first_sequence += repeats


def _create_broadcast_table(
    spark: SparkSession, rows: Iterable[tuple[int, ...]], *names: str
) -> DataFrame:
    """Broadcast an integer table whose size depends only on the window and partition count."""
    columns = np.array(list(rows), np.int64).reshape(-1, len(names)).T
    return broadcast(spark.createDataFrame(pa.table(list(columns), names=names)))
