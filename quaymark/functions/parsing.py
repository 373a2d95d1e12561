"""Parse numbers and dates from raw strings. Invalid input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lpad,
    octet_length,
    regexp_extract,
    replace,
    substring,
    substring_index,
    when,
)

from quaymark.functions import ColumnOrName, as_column
from quaymark.functions.dates import date_key

# Patterns for well-formed export values. Input is not trimmed first, and the end anchor is
# \z because $ would accept a trailing newline.
DIGITS_PATTERN = r"\A[0-9]+\z"
SIGNED_DIGITS_PATTERN = r"\A-?[0-9]+\z"
NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
DATE_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"
TIME_PATTERN = r"((?:[01]?[0-9]|2[0-3]):[0-5][0-9])"


def matches_pattern(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the text matches the regex; return null for null input."""
    return as_column(text).rlike(pattern)


def parse_number(
    text: ColumnOrName, sql_type: str, pattern: str = NUMBER_PATTERN
) -> Column:
    """Parse a number, rounded to the type's scale; return null on malformed input or overflow."""
    text = as_column(text)
    return when(text.rlike(pattern), text.try_cast(sql_type))


def parse_id(text: ColumnOrName) -> Column:
    """Parse a digits-only string as a 64-bit id, ignoring leading zeros."""
    return parse_number(text, "bigint", DIGITS_PATTERN)


def parse_count(text: ColumnOrName) -> Column:
    """Parse a digits-only string as a 32-bit count."""
    return parse_number(text, "int", DIGITS_PATTERN)


def parse_quantity(text: ColumnOrName) -> Column:
    """Parse a signed 32-bit quantity. Returned items have negative quantities."""
    return parse_number(text, "int", SIGNED_DIGITS_PATTERN)


def parse_date(text: ColumnOrName) -> Column:
    """Parse a leading M/D/YYYY date, ignoring trailing text; return null for an invalid date."""
    text = as_column(text)
    month_and_day = substring_index(text, "/", 2)
    year = substring(text, octet_length(month_and_day) + 2, 4)
    iso_date = concat(year, lit("-"), replace(month_and_day, lit("/"), lit("-")))
    return when(text.rlike(f"{DATE_PATTERN}(?<!0000)"), iso_date.try_cast("date"))


def parse_minute(text: ColumnOrName) -> Column:
    """Parse ``M/D/YYYY H:MM`` to a YYYYMMDDHHMM number that sorts chronologically in any time zone.

    The result is null if the date is invalid. A missing or invalid time defaults to midnight.
    """
    time_text = regexp_extract(text, f"{DATE_PATTERN} {TIME_PATTERN}", 1)
    hours_and_minutes = lpad(replace(time_text, lit(":")), 4, "0").cast("int")
    return date_key(parse_date(text)).cast("bigint") * 10_000 + hours_and_minutes
