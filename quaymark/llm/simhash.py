"""Group near-duplicate documents by SimHash fingerprint and keep one document per group.

Each text is read once and reduced to a 64-bit fingerprint. Fingerprints are deduplicated before the
similarity search, so any number of exact duplicates collapses to a single graph node.
"""

from itertools import batched, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    monotonically_increasing_id,
    row_number,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from quaymark.functions import alias_columns
from quaymark.llm import tasks
from quaymark.llm.components import connected_components
from quaymark.llm.pigeonhole import FINGERPRINT_BITS, find_near_duplicate_edges
from quaymark.operators.joins import salted_join

# Matches the seed of Spark's built-in xxhash64.
SEED = 42
SHINGLES_PER_BATCH = 1 << 15


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    distance: int = 3,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Return one row per document with only its id, ``fingerprint`` and ``component_id``.

    Two fingerprints are connected if their Hamming distance is at most ``distance``, and
    ``component_id`` is the minimum id in the connected component. Texts with no words, including
    nulls, have fingerprint 0 and are grouped together. Grouping depends only on the text, even for
    rows that share an id. Null ids sort last, so ``component_id`` is null only if every id in the
    group is null.
    """
    doc_fingerprints, groups = _group_near_duplicates(
        docs, shingle_words, distance, text, doc_id
    )
    labelled = salted_join(
        doc_fingerprints, groups, ["fingerprint"], "left", spread_by="row"
    )
    return labelled.select(
        col("id").alias(doc_id), "fingerprint", col("keeper.id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    distance: int = 3,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Keep exactly one row per ``near_duplicates`` group, preserving all columns.

    The row with the minimum id is kept, with nulls last. Ties, such as duplicate rows, are broken
    by the text hash and then the row hash, so the result does not depend on input order.
    """
    _, groups = _group_near_duplicates(docs, shingle_words, distance, text, doc_id)
    key_col = tasks.unique_column_name(docs, "key")
    rank_col = tasks.unique_column_name(docs, "rank")
    # Serialise both join keys to JSON so their types match and the join reuses the window's shuffle.
    canonical_keys = groups.filter(col("own") == col("keeper")).select(
        to_json("keeper").alias(key_col)
    )
    doc_key = struct(
        *alias_columns(
            unnamed=isnull(doc_id),
            id=doc_id,
            text_hash=xxhash64(tasks.sanitize_text(text)),
        )
    )
    row_hash = xxhash64(to_json(struct("*")))
    return (
        docs.withColumns({key_col: to_json(doc_key), rank_col: row_hash})
        .withColumn(
            rank_col, row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
        )
        .filter(col(rank_col) == 1)
        .join(canonical_keys, key_col, "left_semi")
        .drop(key_col, rank_col)
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingle hashes. Words are split on ASCII
    whitespace, and only A-Z are lowercased. A text with fewer than ``shingle_words`` words is
    treated as a single shingle.
    """
    words = text.lower().split()
    shifted_words = (words[offset:] for offset in range(min(shingle_words, len(words))))
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    for batch in batched(hashes, SHINGLES_PER_BATCH):
        bits = np.unpackbits(np.fromiter(batch, np.uint64, len(batch)).view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
        n_shingles += len(batch)
    return np.packbits(2 * bit_counts > n_shingles).view(np.int64).item()


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, distance: int, text: str, doc_id: str
) -> tuple[DataFrame, DataFrame]:
    """Return the per-document fingerprints and the group assignment of each distinct fingerprint.

    In the latter, ``own`` identifies the fingerprint's canonical row and ``keeper`` the group's.
    """

    def fingerprint_batch(texts: pa.Array) -> tasks.ColumnValues:
        return [
            [
                fingerprint(doc_bytes, shingle_words)
                for doc_bytes in texts.cast(pa.binary()).to_pylist()
            ]
        ]

    content = tasks.sanitize_text(text)
    fingerprint_udf = tasks.make_text_udf(
        docs.sparkSession, fingerprint_batch, "fingerprint bigint"
    )
    doc_fingerprints = docs.select(
        *alias_columns(
            id=doc_id,
            text_hash=xxhash64(content),
            fingerprint=fingerprint_udf(content).fingerprint,
        )
    )
    doc_fingerprints = tasks.materialize(
        doc_fingerprints.withColumn("row", monotonically_increasing_id()),
        "fingerprints",
    )
    min_doc_key = F.min(struct(isnull("id").alias("unnamed"), "id", "text_hash"))
    nodes = tasks.materialize(
        doc_fingerprints.groupBy("fingerprint").agg(min_doc_key.alias("own")), "points"
    )

    components = connected_components(find_near_duplicate_edges(nodes, distance)).toDF(
        "fingerprint", "root"
    )
    labelled_nodes = nodes.join(components, "fingerprint", "left")
    labelled_nodes = tasks.materialize(
        labelled_nodes.withColumn("root", coalesce("root", "fingerprint")), "groups"
    )
    canonical_keys = labelled_nodes.groupBy("root").agg(F.min("own").alias("keeper"))
    return doc_fingerprints, salted_join(
        labelled_nodes, canonical_keys, ["root"], "inner", spread_by="fingerprint"
    )
