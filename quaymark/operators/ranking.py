"""Deduplicate and number rows without shuffling an entire group to a single task."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    getbit,
    lit,
    pmod,
    raise_error,
    shiftrightunsigned,
    try_add,
    xxhash64,
)

from quaymark.operators.reshape import union_by_name

NUMBERING_BUCKETS = 1024
SORT_BYTES_CONF = "spark.quaymark.sortBytes"
DEFAULT_SORT_BYTES = 32 * 1024 * 1024
SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
AQE_COALESCE_CONFS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)
# Adaptive query execution (AQE) coalesces small sort partitions but cannot split large ones, so
# shuffles start over-partitioned, with a cap that keeps Spark's per-partition overhead manageable.
PARTITIONS_PER_SORT = 4
MAX_PARTITIONS = 20_000
# Maximum size of the duplicate-key bitmap in 64-bit words, so that it can always be broadcast.
MARK_WORDS = 2**19


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``. Null is a valid key.

    Spark applies the ``row_number`` limit in each task before the shuffle. Each task therefore
    emits one row per key regardless of how many it read, so hot keys do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        rows.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")
    )


def split_duplicate_candidates(
    rows: DataFrame, key: Column
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with a known unique key and possible duplicates, shuffling only keys.

    Each duplicate key is hashed to one bit in a bitmap, as in a Bloom filter. Unique keys that
    collide with a set bit are false positives, which become more common as more keys repeat. Rows
    with the same key, including null, stay together. ``rows`` is read several times and must be
    deterministic.
    """

    def get_bit_position(key_hash: Column) -> tuple[Column, Column]:
        return shiftrightunsigned(key_hash, 6) % MARK_WORDS, key_hash.bitwiseAND(
            63
        ).cast("int")

    duplicate_hashes = (
        rows.groupBy(xxhash64(key).alias("hash")).count().filter(col("count") > 1)
    )
    word, bit = get_bit_position(col("hash"))
    bitmask = bit_or(call_function("shiftleft", lit(1).cast("bigint"), bit))
    bitmap = broadcast(
        duplicate_hashes.groupBy(word.alias("_word")).agg(bitmask.alias("_bits"))
    )
    word, bit = get_bit_position(xxhash64(key))
    is_bit_set = (word == col("_word")) & (getbit("_bits", bit) == 1)
    return rows.join(bitmap, is_bit_set, "left_anti"), rows.join(
        bitmap, is_bit_set, "left_semi"
    )


def repartition_for_sort(rows: DataFrame, key: Column) -> DataFrame:
    """Bucket rows by key hash to cap each task's input at about ``SORT_BYTES_CONF`` bytes on disk.

    ``first_per_key`` sorts a task's entire input, and wide rows need around 20 times their
    compressed size to sort. Large splits are therefore read by several tasks, each filtering to one
    bucket. This avoids a shuffle and works regardless of the files' row group layout.
    """
    num_buckets = ceil(_get_max_split_bytes(rows) / _get_sort_bytes(rows))
    if num_buckets <= 1:
        return rows
    bucket = pmod(xxhash64(key), lit(num_buckets))
    return union_by_name(
        *(rows.filter(bucket == index) for index in range(num_buckets))
    )


def tune_shuffle_partitions(rows: DataFrame) -> None:
    """Raise the session's shuffle partition count to suit the on-disk size of the input.

    With a fixed count, each post-shuffle sort grows with the input. ``repartition`` accepts a
    count, but would shuffle a hot key's rows before ``first_per_key`` drops them, so AQE's initial
    partition count is raised instead. If AQE coalescing is disabled, that setting is ignored and
    the static count is raised. Neither is ever lowered, because DataFrames are planned lazily.
    Sources of unknown size are ignored.
    """
    spark = rows.sparkSession
    input_bytes = sum(
        size
        for size in _get_source_sizes(rows)
        if size < spark._jconf.defaultSizeInBytes()
    )
    num_partitions = min(
        ceil(PARTITIONS_PER_SORT * input_bytes / _get_sort_bytes(rows)), MAX_PARTITIONS
    )
    coalesce_enabled = all(
        spark.conf.get(name).strip().lower() == "true" for name in AQE_COALESCE_CONFS
    )
    conf_key = INITIAL_PARTITIONS_CONF if coalesce_enabled else SHUFFLE_PARTITIONS_CONF
    if num_partitions > int(
        spark.conf.get(conf_key, spark.conf.get(SHUFFLE_PARTITIONS_CONF))
    ):
        spark.conf.set(conf_key, str(num_partitions))


def assign_surrogate_keys(
    rows: DataFrame, keys: Sequence[str], name: str, offset: int
) -> DataFrame:
    """Add a unique surrogate key greater than ``offset``. ``rows`` must be unique on ``keys``.

    Rows are hashed into buckets that are numbered in parallel: relative to ``offset``, bucket ``b``
    assigns ``b + 1``, ``b + 1 + NUMBERING_BUCKETS`` and so on. The sequence has small gaps, but
    depends only on ``keys``, so it is deterministic across task retries.
    """
    bucket = pmod(xxhash64(*keys), lit(NUMBERING_BUCKETS))
    row_number = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(*keys)).cast("bigint")
    )
    surrogate_key = try_add(
        lit(offset), (row_number - 1) * NUMBERING_BUCKETS + bucket + 1
    )
    return rows.withColumn(
        name, coalesce(surrogate_key, raise_error(f"no {name} is left"))
    )


def _get_max_split_bytes(rows: DataFrame) -> int:
    """Return the maximum on-disk input size, in bytes, that Spark assigns to one task."""
    return min(
        sum(_get_source_sizes(rows)), rows.sparkSession._jconf.filesMaxPartitionBytes()
    )


def _get_source_sizes(rows: DataFrame) -> list[int]:
    """Return the on-disk size in bytes of each source in the plan, counting repeated scans once."""
    scans = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sources = {
        scan.semanticHash(): scan for scan in map(scans.apply, range(scans.size()))
    }
    return [int(source.stats().sizeInBytes()) for source in sources.values()]


def _get_sort_bytes(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(SORT_BYTES_CONF, str(DEFAULT_SORT_BYTES)))
