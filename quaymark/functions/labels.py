"""Normalize the case and surrounding whitespace of labels."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    initcap,
    lit,
    regexp_extract_all,
    transform,
    trim,
    upper,
    when,
)

from quaymark.functions import ColumnOrName, as_column

# Matches a run of letters, digits and spaces, or a run of any other characters.
CHARACTER_RUN_PATTERN = r"[\p{L}\p{Nd} ]++|[^\p{L}\p{Nd} ]++"
# Matches title-case ASCII words separated by single spaces, the format of most input labels.
ASCII_TITLE_CASE_PATTERN = r"\A[A-Z][a-z]*+(?: [A-Z][a-z]*+)*+\z"


def upper_case(text: ColumnOrName) -> Column:
    """Trim spaces and convert to upper case."""
    return upper(trim(text))


def title_case(text: ColumnOrName) -> Column:
    """Trim spaces and capitalize each alphanumeric run: ``o'NEIL`` -> ``O'Neil``.

    ``initcap`` treats only spaces as word boundaries, so the text is first split at all others.
    """
    text = as_column(text)
    segments = regexp_extract_all(trim(text), lit(CHARACTER_RUN_PATTERN), 0)
    title_cased = array_join(transform(segments, lambda segment: initcap(segment)), "")
    return when(text.rlike(ASCII_TITLE_CASE_PATTERN), text).otherwise(title_cased)
