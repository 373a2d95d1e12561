"""Exactly-once Parquet sinks for ``foreachBatch``.

Each batch writes only to a directory named after its batch ID and reads only the directories of
earlier batches. When Spark retries a batch after a failure, it therefore sees the same state and
overwrites its own output.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, percentile_approx, struct

from quaymark.operators.joins import broadcast_if_small, is_broadcastable
from quaymark.operators.reshape import union_by_name
from quaymark.sources import schemas, storage
from quaymark.sources.warehouse import marked_writer

# Write a new snapshot once pending changes reach this fraction of the current snapshot's size.
MAX_CHANGE_SHARE = 0.5
# Below that threshold, compact the changes into a digest once this many batches are pending.
MAX_CHANGE_BATCHES = 50
# Key lookups filter on this many ranges, so Parquet predicate pushdown can skip unrelated data.
NUM_KEY_RANGES = 32


@dataclass(frozen=True)
class AppendTable:
    """An append-only table with one ``batch=<id>`` directory per batch, readable as plain Parquet."""

    spark: SparkSession
    folder: str
    columns: schemas.Columns
    _made_here: set[int] = field(default_factory=set, init=False)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch, overwriting the output of any earlier attempt."""
        marked_writer(rows).mode("overwrite").parquet(self._path(batch_id))
        self._made_here.add(batch_id)

    def retire(self, before: int) -> None:
        """Delete this run's batches with an ID below ``before``. Batches from other runs are kept."""
        for batch_id in [
            written_id for written_id in self._made_here if written_id < before
        ]:
            storage.remove_owned_dir(self.spark, self._path(batch_id))
            self._made_here.remove(batch_id)

    def batches(self, before: int | None = None) -> list[int]:
        """Return the completed batch IDs. Batches run sequentially, so incomplete ones come last."""
        names = storage.list_dir(self.spark, self.folder)
        all_ids = (
            int(name.removeprefix("batch="))
            for name in names
            if name.startswith("batch=")
        )
        batch_ids = sorted(
            batch_id for batch_id in all_ids if before is None or batch_id < before
        )
        while batch_ids and not storage.is_complete(
            self.spark, self._path(batch_ids[-1])
        ):
            batch_ids.pop()
        return batch_ids

    def size(self, batch_ids: Sequence[int]) -> int:
        """Return the total size of the given batches in bytes."""
        return sum(
            storage.get_dir_size(self.spark, self._path(batch_id))
            for batch_id in batch_ids
        )

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all completed batches by default."""
        paths = map(self._path, self.batches() if batch_ids is None else batch_ids)
        return self.spark.read.schema(schemas.to_ddl(self.columns)).parquet(*paths)

    def _path(self, batch_id: int) -> str:
        return f"{self.folder}/batch={batch_id}"


class UpsertTable:
    """A merge-on-read table with one row per key.

    Data is stored in three levels: a snapshot, a digest of compacted changes since that snapshot,
    and the changes from the latest batches.

    ``merge`` reduces rows to one per key, for example by keeping the latest or by summing them. It
    must be commutative and associative, as rows may arrive in any order or be partially merged.

    A batch normally writes only its own rows. The snapshot is rewritten once the changes are large
    relative to it, so the amortized write cost scales with the feed rather than the table size.
    Files superseded by a new snapshot or digest are retained for in-flight readers until the next
    one is written.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        columns: schemas.Columns,
        keys: Sequence[str],
        merge: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.keys, self.merge = list(keys), merge
        self.levels = self.snapshots, self.digests, self.changes = [
            AppendTable(spark, f"{table_dir}/{level}", columns)
            for level in ("snapshots", "digests", "changes")
        ]

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Merge a batch into the table, compacting if a threshold has been reached."""
        snapshot_ids, digest_ids, change_ids = ids_by_level = self._parts(
            before=batch_id
        )
        change_bytes = self.digests.size(digest_ids) + self.changes.size(change_ids)
        if change_bytes >= MAX_CHANGE_SHARE * self.snapshots.size(snapshot_ids):
            level = self.levels.index(self.snapshots)
        elif len(change_ids) >= MAX_CHANGE_BATCHES:
            level = self.levels.index(self.digests)
        else:
            self.changes.write(
                self.merge(rows).sortWithinPartitions(self.keys), batch_id
            )
            return
        merged_df = self.merge(union_by_name(*self._read(ids_by_level)[level:], rows))
        sorted_df = merged_df.repartitionByRange(*self.keys).sortWithinPartitions(
            self.keys
        )
        self.levels[level].write(sorted_df, batch_id)
        for table in self.levels[level:]:
            table.retire(before=max(snapshot_ids + ids_by_level[level], default=0))

    def read(self) -> DataFrame:
        """Return the current rows, merging only the changed keys if they can be broadcast."""
        _, digest_ids, change_ids = ids_by_level = self._parts()
        snapshot_df, *change_levels = self._read(ids_by_level)
        if not (digest_ids or change_ids):
            return snapshot_df
        changes_df = union_by_name(*change_levels)
        keys_df = changes_df.select(struct(*self.keys).alias("changed_key"))
        if not is_broadcastable(keys_df):
            return self.merge(union_by_name(snapshot_df, changes_df))
        unmatched_df, matched_df = (
            snapshot_df.join(
                broadcast(keys_df), struct(*self.keys) == keys_df.changed_key, how
            )
            for how in ("left_anti", "left_semi")
        )
        return union_by_name(
            unmatched_df, self.merge(union_by_name(matched_df, changes_df))
        )

    def rows_before(self, batch_id: int, keys_df: DataFrame) -> DataFrame:
        """Return the rows for the keys in ``keys_df`` as they were before ``batch_id``.

        Requires a single integer key column. Snapshots are sorted by key, so files outside the
        requested key ranges are skipped.
        """
        (key,) = self.keys
        range_filters = (
            col(key).between(*bounds) for bounds in _compute_key_ranges(keys_df, key)
        )
        existing_df = union_by_name(*self._read(self._parts(before=batch_id)))
        pruned_df = existing_df.filter(reduce(or_, range_filters, lit(False)))
        return self.merge(
            pruned_df.join(broadcast_if_small(keys_df.select(key)), key, "left_semi")
        )

    def _parts(self, before: int | None = None) -> list[list[int]]:
        """Return the active batch IDs per level: the latest snapshot and digest, and later changes."""
        ids_by_level, last_id = [], -1
        for table in self.levels:
            newer_ids = [
                batch_id for batch_id in table.batches(before) if batch_id > last_id
            ]
            ids_by_level.append(newer_ids if table is self.changes else newer_ids[-1:])
            last_id = max(newer_ids, default=last_id)
        return ids_by_level

    def _read(self, ids_by_level: list[list[int]]) -> list[DataFrame]:
        return [
            table.read(batch_ids) for table, batch_ids in zip(self.levels, ids_by_level)
        ]


def _compute_key_ranges(rows: DataFrame, key: str) -> list[tuple[int, int]]:
    """Return (min, max) ranges that cover all keys, with roughly the same number of keys in each."""
    bounds = rows.agg(
        percentile_approx(key, [n / NUM_KEY_RANGES for n in range(NUM_KEY_RANGES)])
    ).scalar()
    bucket_id = F.size(F.filter("edges", lambda bound: bound <= col(key)))
    buckets = rows.select(key, bounds.alias("edges")).groupBy(bucket_id.alias("part"))
    return buckets.agg(F.min(key), F.max(key)).drop("part").collect()


def create_counter_table(
    spark: SparkSession, table_dir: str, keys: schemas.Columns, counters: Sequence[str]
) -> UpsertTable:
    """Create an upsert table that sums the counter columns by key across batches."""

    def sum_counters(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in counters))

    columns = {**keys, **schemas.columns_of_type("bigint", *counters)}
    return UpsertTable(spark, table_dir, columns, list(keys), sum_counters)
