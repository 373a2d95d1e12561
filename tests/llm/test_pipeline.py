"""Tests for the corpus pipeline and predefined queries. All credentials are fake."""

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from quaymark.llm import corpus, queries
from tests.llm import brute_force
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
)
from tests.llm.test_packing import encode_text
from tests.support import create_arrow_table, list_data_files, read_rows

CORPUS_SCHEMA = (
    DOCUMENT_SCHEMA
    | {"n_chars": "bigint"}
    | dict.fromkeys(("kept", "document", "key"), "string")
)
BENCHMARK_ITEM = generate_text(500, 15)


def write_corpus(corpus_dir, texts):
    docs = [
        {
            "doc_id": doc_id,
            "text": text,
            "n_chars": text and len(text),
            "kept": "own",
            "document": "own",
        }
        for doc_id, text in texts
    ]
    tables = {
        "documents": (CORPUS_SCHEMA, docs),
        "labels": (
            DOCUMENT_SCHEMA | {"quality": "int"},
            [{"doc_id": n, "quality": 1} for n in range(30)],
        ),
        "benchmark": (
            {"item_id": "bigint", "text": "string"},
            [{"item_id": 1, "text": BENCHMARK_ITEM}],
        ),
    }
    for name, (schema, rows) in tables.items():
        pq.write_table(create_arrow_table(schema, rows), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def sha256(text):
    return hashlib.sha256(
        text if isinstance(text, bytes) else text.encode()
    ).hexdigest()


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    clean_texts = {n: generate_text(n) for n in range(40)} | {
        None: generate_text(40),
        41: generate_text(41, 20_000),
    }
    dirty_texts = {
        50: generate_text(50).replace(" ", " | "),
        51: None,
        52: generate_text(1).replace(" ", "\n"),
        53: f"{generate_text(53)}. {BENCHMARK_ITEM}.",
        54: f"{generate_text(54)} password=Zk29xQ7pLm4v",
    }
    corpus_dir = write_corpus(
        tmp_path, [*clean_texts.items(), *dirty_texts.items(), (2, generate_text(2))]
    )
    output_dir = str(tmp_path / "output")
    texts_by_stage = {}
    corpus_pipeline.write_training_set(spark, corpus_dir, output_dir)
    for name, _ in corpus_pipeline.STAGES[:-1]:
        docs = corpus.read(spark, output_dir, name)
        rows = docs.collect()
        assert docs.columns == list(CORPUS_SCHEMA)
        assert all(row[2:] == (len(row.text), "own", "own", None) for row in rows)
        texts_by_stage[name] = [(row.doc_id, row.text) for row in rows]

    assert len(texts_by_stage["quality"]) == len(clean_texts) + 4
    assert len(texts_by_stage["near_duplicates"]) == len(clean_texts) + 2
    expected = clean_texts | {
        53: f"{generate_text(53)}. .",
        54: f"{generate_text(54)} password=<SECRET>",
    }
    assert dict(texts_by_stage["secrets"]) == expected
    chunks = corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir).collect()
    token_ids = {
        doc_id: np.array([*encode_text(text), 0], "<u4")
        for doc_id, text in expected.items()
    }
    assert sum(chunk.length for chunk in chunks) == sum(map(len, token_ids.values()))
    for chunk in chunks:
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.doc_id][chunk.start :][: chunk.length]
        )
    sequences = read_rows(output_dir, "sequences")
    assert sum(row["n_tokens"] for row in sequences) == sum(
        map(len, token_ids.values())
    )

    files_before_rerun = list_data_files(output_dir)
    corpus_pipeline.write_training_set(spark, corpus_dir, output_dir)
    assert list_data_files(output_dir) == files_before_rerun


def test_empty_corpus_produces_no_chunks(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []


@pytest.fixture(scope="module")
def smallest(sample_dir):
    return sample_dir.replace("sf0.01", "sf0.001")


@pytest.fixture(scope="module")
def texts(smallest):
    texts_by_id = {
        row["doc_id"]: row["text"] for row in read_rows(smallest, "documents")
    }
    return [text for _, text in sorted(texts_by_id.items())]


def test_benchmark_overlap(spark, smallest, texts):
    items = [tuple(row.values()) for row in read_rows(smallest, "benchmark")]
    assert [
        row[1:6]
        for row in collect_sorted_by_id(queries.benchmark_overlap(spark, smallest))
    ] == [
        (
            n_words,
            len(hit_positions),
            len(item_ids),
            sha256(",".join(item_ids)),
            bool(hit_positions),
        )
        for n_words, hit_positions, item_ids in brute_force.find_benchmark_hits(
            texts, items
        )
    ]


def test_secret_findings(spark, smallest, texts):
    for row, text in zip(
        collect_sorted_by_id(queries.secret_findings(spark, smallest)),
        texts,
        strict=True,
    ):
        matches = brute_force.find_fixed_pattern_secrets(text, whole=True)
        spans = [":".join(map(str, secret)) for secret in matches]
        assert row.base_sha256 == sha256(",".join(spans))
        assert set(spans) <= set(row.spans.split(","))
        assert row.n_assign + row.n_access + row.n_hex == len(spans)


def test_assignment_span_covers_full_match(spark, tmp_path):
    # These credentials are fake test data.
    expected = {
        f'😀 Token = "{"ab12" * 8}"': "assign:2:43,hex:11:43",
        f"API_KEY:AKIA{'Z' * 12} secret=short": "assign:0:24,access:8:24",
        f"AKIA{'Z' * 12}TOKEN=aaaaaaaa": "access:0:21,assign:16:30",
        None: "",
    }
    create_documents_df(spark, list(expected)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = collect_sorted_by_id(queries.secret_findings(spark, str(tmp_path)))
    assert [row.spans for row in rows] == list(expected.values())
    assert [row.base_sha256 for row in rows] == list(map(sha256, expected.values()))
    counts = [(row.n_assign, row.n_access, row.n_hex) for row in rows]
    assert counts == [(1, 0, 1), (1, 1, 0), (1, 1, 0), (0, 0, 0)]


def test_near_duplicate_groups(spark, smallest, texts):
    rows = collect_sorted_by_id(queries.near_duplicate_groups(spark, smallest))
    assert [row.fingerprint for row in rows] == [
        f"{brute_force.simhash(text):016x}" for text in texts
    ]


def test_repeated_passages(spark, smallest, texts):
    assert [
        row[2:]
        for row in collect_sorted_by_id(queries.repeated_passages(spark, smallest))
    ] == [
        (sum(end - start for start, end in spans), len(spans), sha256(remaining_bytes))
        for spans, remaining_bytes in brute_force.find_repeated_spans(texts, 200)
    ]


@pytest.mark.parametrize(
    ("query", "table", "is_right", "least"),
    [
        (
            queries.toxicity_scores,
            "labels",
            "if(held_out, predicted = toxic, NULL)",
            0.9,
        ),
        (
            queries.language_predictions,
            "documents",
            "if(held_out, lang_pred = lang, NULL)",
            0.98,
        ),
        (
            queries.quality_verdicts,
            "labels",
            "if(base_failed, NULL, kept = (quality = 1))",
            0.98,
        ),
    ],
    ids=["toxicity", "language", "quality"],
)
def test_accuracy_on_sample_corpus(spark, sample_dir, query, table, is_right, least):
    predictions_df = query(spark, sample_dir).join(
        corpus.read(spark, sample_dir, table), "doc_id"
    )
    assert predictions_df.selectExpr(f"avg(int({is_right}))").first()[0] >= least
