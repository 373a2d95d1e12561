"""Join helpers that broadcast small tables and salt hot keys when joining larger ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    equal_null,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

BROADCAST_THRESHOLD_CONF = "spark.quaymark.broadcastBytes"
DEFAULT_BROADCAST_THRESHOLD_BYTES = 10 * 1024 * 1024
MAX_HOT_KEYS = 100
HOT_KEY_SAMPLE_FRACTION = 0.01
SALTS_PER_PARTITION = 4


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the broadcast threshold."""
    threshold = int(
        df.sparkSession.conf.get(
            BROADCAST_THRESHOLD_CONF, str(DEFAULT_BROADCAST_THRESHOLD_BYTES)
        )
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough; otherwise leave it for a shuffle join."""
    return broadcast(df) if is_broadcastable(df) else df


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    spread_by: str | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which must be unique on ``keys``. Null keys never match.

    A small lookup table is broadcast. Otherwise, hot keys in ``rows`` are salted using the
    ``spread_by`` column. Omit it if ``rows`` is already aggregated to a few rows per key.
    """
    if is_broadcastable(lookup_df):
        return rows.join(broadcast(lookup_df), list(keys), how)
    if not spread_by:
        return rows.join(lookup_df, list(keys), how)
    return salted_join(rows, lookup_df, keys, how, spread_by)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: str,
    hot_hashes: Sequence[int] | None = None,
) -> DataFrame:
    """Join to a lookup table, salting hot keys and replicating only their lookup rows per salt.

    Callers that join the same rows more than once can precompute ``hot_hashes`` with ``hot_keys``.
    """
    hot_hashes = hot_keys(rows, keys)[0] if hot_hashes is None else hot_hashes
    if not hot_hashes:
        return rows.join(lookup_df, list(keys), how)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = when(
        xxhash64(*keys).isin(*hot_hashes), SALTS_PER_PARTITION * num_partitions
    ).otherwise(1)
    salted_rows = rows.withColumn("_salt", pmod(F.hash(spread_by), num_salts))
    salted_lookup = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_rows.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def hot_keys(rows: DataFrame, *keys: Sequence[str]) -> list[list[int]]:
    """Return the hashes of the most frequent values of each join key, in a single pass.

    Each key is a sequence of column names. Sampling is sufficient because hot keys only affect how
    a join is partitioned, never its result.
    """
    hashes = array(*(xxhash64(*columns) for columns in keys))
    sample = rows.select(hashes.alias("hashes")).sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
    values = sample.select(posexplode("hashes").alias("key", "value"))
    counts = values.groupBy("key", "value").count()
    most_frequent = (
        counts.filter(col("count") > 1)
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS * len(keys))
    )
    return [
        [row.value for row in most_frequent if row.key == index]
        for index in range(len(keys))
    ]


def left_join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join on ``keys`` with null-safe equality. ``right`` must have one row per key.

    If ``keys`` is empty, ``right`` must have at most one row, which is joined to every left row.
    """
    if not keys:
        right_row = right.select(struct("*")).scalar()
        return left.withColumn("_figures", right_row).select(
            *left.columns, "_figures.*"
        )
    key_aliases = {key: f"_{key}" for key in keys}
    join_condition = [equal_null(key, alias) for key, alias in key_aliases.items()]
    joined = left.join(right.withColumnsRenamed(key_aliases), join_condition, "left")
    return joined.drop(*key_aliases.values())


def upsert_rows(existing: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Upsert ``incoming`` into ``existing``, replacing rows that match on ``key``."""
    unmatched = existing.join(
        broadcast_if_small(incoming.select(key)), key, "left_anti"
    )
    return unmatched.unionByName(incoming)
