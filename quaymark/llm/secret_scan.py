"""Detect and redact credentials in documents.

Three fixed patterns cover the simple cases. Any other value in a credential context is scored by
the estimated number of guesses needed to crack it. Prose and placeholders ("the password is
required", ``pwd=your_password_here``) score low because they consist of words that are frequent in
the corpus, whereas real secrets score high.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from quaymark.llm import tasks
from quaymark.llm.guess_cost import GuessCostEstimator

# Maps each kind to (regex, minimum secret length). The capture group is the secret.
FIXED_PATTERNS = {
    "assign": (
        r"""(?i:(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?)([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]{12,})", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
SECRET_KINDS = [*FIXED_PATTERNS, "guess"]
# Credential names in English, German, French and Spanish.
CREDENTIAL_NAME_PATTERN = (
    "pass(?:word|wd|phrase|code|wort)|pwd|secret|token|credentials?|kennwort|mot de passe"
    "|contraseña|(?:api|access|auth|private|secret|signing)[_ -]?key|_pass"
)
CREDENTIAL_VALUE_PATTERN = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']*[^\s"',;.)]))"""
# Matches credentials in assignments, prose, CLI options, auth headers, URLs and XML elements.
CREDENTIAL_CONTEXT_PATTERN = re.compile(
    rf"""(?:(?:{CREDENTIAL_NAME_PATTERN})(?:_base|_hash|_value|_?[0-9])?["']?[ \t]*(?:=>|:=|[:=])[ \t]*"""
    rf"|(?P<prose>(?:{CREDENTIAL_NAME_PATTERN}) (?:is|ist|est|es):? |\bbearer +)"
    rf"|--(?:{CREDENTIAL_NAME_PATTERN}) +|authorization: *basic +){CREDENTIAL_VALUE_PATTERN}"
    rf"|://[^\s:/@]*:([^\s/@]+)@|(?:{CREDENTIAL_NAME_PATTERN})>([^\s<>]+)</",
    re.IGNORECASE,
)
# Code that fetches a credential: a call, a subscript or an environment variable.
CODE_REFERENCE_PATTERN = re.compile(
    r"[a-z_][A-Za-z_.]*[(\[][A-Za-z_]*\]?|\$[A-Z_]+|\$\{[A-Za-z_.]+\}"
)
# Texts that fail this prefilter cannot match any of the detection patterns above.
PREFILTER_PATTERN = (
    rf"(?i:{CREDENTIAL_NAME_PATTERN}|bearer |basic )|://|AKIA|[0-9a-f]{{32}}"
)
MAX_WORD_LENGTH = 24
COUNT_BUFFER_SIZE = 1_000_000
FINDING_SCHEMA = (
    "struct<kind: string, start: int, end: int, guess_bits: double, shape: string,"
    " match_start: int>"
)


class Finding(NamedTuple):
    """A detected secret, with its span in code points and its guess cost.

    ``shape`` lists the segment kinds in its lowest-cost segmentation. For ``assign`` findings,
    ``match_start`` is the offset of the credential name that precedes the secret. For all other
    kinds it equals ``start``.
    """

    kind: str
    start: int
    end: int
    guess_bits: float
    shape: str
    match_start: int


def get_most_frequent_words(
    docs: DataFrame, size: int = 30_000, text: str = "text"
) -> list[str]:
    """Return the ``size`` most frequent lowercased words, breaking ties alphabetically."""
    texts = docs.select(tasks.sanitize_text(text).alias("text"))
    counts = tasks.map_batches(texts, _count_words, "word string, n bigint")
    counts = tasks.materialize(
        counts.groupBy("word").agg(F.sum("n").alias("n")), "word-counts"
    )
    return tasks.collect_most_frequent(counts, "word", size)["word"].to_pylist()


def scan_secrets(
    docs: DataFrame,
    words: Sequence[str] = (),
    min_bits: float = 36.0,
    marker: str = "<SECRET>",
    text: str = "text",
) -> DataFrame:
    """Add the columns ``secrets`` (findings sorted by start, then kind) and ``redacted_text``.

    Fixed-pattern matches are always reported. Any other value in a credential context is reported
    with kind ``guess`` if its guess cost against the ranked ``words`` is at least ``min_bits``.
    The threshold is doubled for a plain word in prose, which may simply be out of vocabulary. Code
    that looks up a credential is ignored.

    Findings of different kinds may overlap; adjacent or overlapping findings are replaced with a
    single ``marker``. Null and empty texts have no findings and are unchanged. Rows are scanned
    independently, and existing columns with the output names are overwritten.
    """
    broadcast_estimator = docs.sparkSession.sparkContext.broadcast(
        GuessCostEstimator(words)
    )

    def scan_batch(texts: pa.Array) -> tasks.ColumnValues:
        secrets = [[]] * len(texts)
        redacted = [None] * len(texts)
        for row in np.flatnonzero(pc.match_substring_regex(texts, PREFILTER_PATTERN)):
            doc_text = texts[row].as_py()
            secrets[row] = _find_secrets(doc_text, broadcast_estimator.value, min_bits)
            redacted[row] = _redact(doc_text, secrets[row], marker)
        return secrets, redacted

    output_schema = f"secrets array<{FINDING_SCHEMA}>, redacted_text string"
    scan_result = tasks.make_text_udf(docs.sparkSession, scan_batch, output_schema)(
        tasks.sanitize_text(text)
    )
    scanned_docs = tasks.with_struct_fields(docs, scan_result)
    return scanned_docs.withColumn("redacted_text", coalesce("redacted_text", text))


def _find_secrets(
    text: str, estimator: GuessCostEstimator, min_bits: float
) -> list[Finding]:
    def build_finding(kind: str, start: int, end: int, match_start: int) -> Finding:
        segments = estimator.segments(text[start:end])
        shape = "+".join(segment.kind for segment in segments)
        guess_bits = sum(segment.bits for segment in segments)
        return Finding(kind, start, end, guess_bits, shape, match_start)

    findings = [
        build_finding(kind, *match.span(1), match.start())
        for kind, (pattern, min_length) in FIXED_PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    ]
    fixed_pattern_spans = {(finding.start, finding.end) for finding in findings}
    for match in CREDENTIAL_CONTEXT_PATTERN.finditer(text):
        value = match[match.lastindex]
        span = match.span(match.lastindex)
        is_unquoted = span[1] == match.end()
        if (
            span in fixed_pattern_spans
            or is_unquoted
            and CODE_REFERENCE_PATTERN.fullmatch(value)
        ):
            continue
        is_prose_word = (
            match["prose"] and is_unquoted and value.isalpha() and value[1:].islower()
        )
        finding = build_finding("guess", *span, span[0])
        if finding.guess_bits >= min_bits * (2 if is_prose_word else 1):
            findings.append(finding)
    return sorted(
        findings, key=lambda finding: (finding.start, SECRET_KINDS.index(finding.kind))
    )


def _redact(text: str, findings: Sequence[Finding], marker: str) -> str:
    parts, cursor = [], 0
    for finding in findings:
        if finding.start > cursor or not parts:
            parts += [text[cursor : finding.start], marker]
        cursor = max(cursor, finding.end)
    return "".join([*parts, text[cursor:]])


def _count_words(batches: tasks.Batches) -> Iterator[tasks.ColumnValues]:
    """Count words per slice and pre-aggregate the partial counts before the shuffle."""

    def merge_counts(partial_counts: list[pa.StructArray]) -> tasks.ColumnValues:
        tokens, counts = pa.concat_arrays(partial_counts).flatten()
        words = pc.utf8_lower(pc.ascii_trim(tokens, """.,;:!?"'()"""))
        is_short = pc.less_equal(pc.utf8_length(words), MAX_WORD_LENGTH)
        is_word = pc.and_(pc.utf8_is_alpha(words), is_short)
        encoded = words.filter(is_word).dictionary_encode()
        totals = np.bincount(
            encoded.indices, counts.filter(is_word), len(encoded.dictionary)
        )
        return encoded.dictionary, totals.astype(np.int64)

    partial_counts = []
    for batch in tasks.slice_batches(batches, "text"):
        partial_counts.append(
            pc.ascii_split_whitespace(batch["text"]).flatten().value_counts()
        )
        if sum(map(len, partial_counts)) > COUNT_BUFFER_SIZE:
            yield merge_counts(partial_counts)
            partial_counts = []
    if partial_counts:
        yield merge_counts(partial_counts)
