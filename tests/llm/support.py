"""Test helpers for generating synthetic text and small document DataFrames."""

import random

from tests.support import create_df

DOCUMENT_SCHEMA = {"doc_id": "bigint", "text": "string"}
SYLLABLES = {
    "north": "th in er an re on at en st ou ing ed".split(),
    "south": "ci ón as ue ra do mi ez ta ña que ja".split(),
    "east": "ка но ли ст ов ре ж ые ть по ма щи".split(),
}


def generate_text(seed, n_words=80, language="north"):
    """Generate deterministic text from synthetic words of one to three syllables."""
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 3)) for _ in range(n_words)
    )
    return " ".join(map("".join, word_syllables))


def create_documents_df(spark, texts, ids=None):
    """Create a document DataFrame with up to three partitions. IDs default to 0, 1, 2, etc."""
    rows = (
        {"doc_id": doc_id, "text": text}
        for doc_id, text in zip(ids or range(len(texts)), texts)
    )
    return create_df(spark, DOCUMENT_SCHEMA, rows).coalesce(3)


def collect_sorted_by_id(df):
    return sorted(df.collect(), key=lambda row: row.doc_id)
