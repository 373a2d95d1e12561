"""Contract tests for all document operators: empty input, nulls, duplicates and extra columns."""

import pytest
from pyspark.sql.functions import lit

from quaymark.llm.decontamination import decontaminate
from quaymark.llm.deobfuscation import fit_decoder
from quaymark.llm.language import fit_identifier, identify_language
from quaymark.llm.packing import tokenize_and_chunk, assign_chunks_to_sequences
from quaymark.llm.pseudonyms import pseudonymize
from quaymark.llm.quality import fit_log_ratios, score_quality
from quaymark.llm.repeats import remove_repeats
from quaymark.llm.secret_scan import get_most_frequent_words, scan_secrets
from quaymark.llm.simhash import near_duplicates
from quaymark.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.support import create_documents_df

# Operators keyed by one of the columns they add. Any model is fitted on the input DataFrame.
OPERATORS = {
    "safe_text": lambda docs: pseudonymize(docs, "a test key"),
    "n_hit": lambda docs: decontaminate(
        docs, docs.withColumnRenamed("doc_id", "item_id")
    ),
    "toxicity": lambda docs: score_toxicity(
        docs, fit_toxicity(docs, fit_decoder(docs), label="doc_id")
    ),
    "secrets": lambda docs: scan_secrets(docs, get_most_frequent_words(docs)),
    "component_id": near_duplicates,
    "language": lambda docs: identify_language(
        docs, fit_identifier(docs, language="doc_id")
    ),
    "kept": lambda docs: score_quality(docs, fit_log_ratios(docs, docs)),
    "kept_text": remove_repeats,
    "sequence_id": lambda docs: assign_chunks_to_sequences(
        tokenize_and_chunk(docs, 16), 16
    ),
}
NARROW_OUTPUT_OPERATORS = ("component_id", "sequence_id")
PASSTHROUGH_COLUMNS = (
    "result",
    "_result",
    "KEY",
    "row",
    "rank",
    "content",
    "cut_text",
    "id",
    "a.b `c",
)


@pytest.mark.parametrize("added", OPERATORS)
def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark, added):
    def run_operator(texts, ids):
        extra_columns = dict.fromkeys((*PASSTHROUGH_COLUMNS, added), lit("own"))
        return OPERATORS[added](
            create_documents_df(spark, texts, ids).withColumns(extra_columns)
        )

    ids = [1, 1, 1, None, None, 2]
    result_df = run_operator(["same text", "same text", None, "other", None, ""], ids)
    rows = result_df.collect()
    assert sorted(row.doc_id or 0 for row in rows) == sorted(
        doc_id or 0 for doc_id in ids
    )
    assert result_df.columns.count(added) == 1 and all(
        row[added] != "own" for row in rows
    )
    assert added in NARROW_OUTPUT_OPERATORS or all(
        row[name] == "own" for row in rows for name in PASSTHROUGH_COLUMNS
    )

    empty_df = run_operator([], [])
    assert empty_df.collect() == [] and empty_df.dtypes == result_df.dtypes
