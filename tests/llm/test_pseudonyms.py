"""Tests for format-preserving pseudonymization. The key and all PII values are fake."""

import re
from datetime import date, timedelta

import pytest

from quaymark.llm.pseudonyms import pseudonymize
from tests.llm.support import collect_sorted_by_id, create_documents_df, generate_text
from tests.support import get_executed_plan

KEY = "a test key"
PII_SAMPLES = {
    "4111 1111 1111 1111": "card",
    "4111111111111111": "card",
    "3782-822463-10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "+1 (212) 555-0100": "phone",
    "212.555.0100": "phone",
    "+44 20 7946 0958": "phone",
    "667-65-4320": "ssn",
    "192.0.2.44": "ip",
    "Zoë.Doe_77+x@mail.example.com": "email",
    "1987-03-21": "date",
    "03/21/1987": "date",
    "21.03.1987": "date",
    "1987/03/21": "date",
    "21/03/1987": "date",
    "MU17 BOMM 0101 1010 3030 0200 000M UR": "iban",
}


def shape(value):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", value)))


def extract_digits(value):
    return re.sub(r"\D", "", value)


@pytest.fixture(scope="module")
def result(spark):
    texts = [
        *(f"Write to {value}." for value in PII_SAMPLES),
        " and ".join(PII_SAMPLES),
    ]
    return pseudonymize(create_documents_df(spark, texts), KEY)


@pytest.fixture(scope="module")
def pseudonyms(result):
    return {
        value: row.pseudonyms[0].value
        for value, row in zip(PII_SAMPLES, collect_sorted_by_id(result))
    }


def test_pseudonyms_preserve_format_and_are_consistent_across_documents(
    result, pseudonyms
):
    *single_value_rows, combined_row = collect_sorted_by_id(result)
    assert [row.safe_text for row in single_value_rows] == [
        f"Write to {new}." for new in pseudonyms.values()
    ]
    assert combined_row.safe_text == " and ".join(pseudonyms.values())
    assert [finding.kind for finding in combined_row.pseudonyms] == list(
        PII_SAMPLES.values()
    )
    assert all(
        old != new and shape(old) == shape(new) for old, new in pseudonyms.items()
    )
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(result))


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    assert (
        extract_digits(pseudonyms["4111 1111 1111 1111"])
        == pseudonyms["4111111111111111"]
    )
    assert extract_digits(pseudonyms["+1 (212) 555-0100"]) == "1" + extract_digits(
        pseudonyms["212.555.0100"]
    )
    day = date.fromisoformat(pseudonyms["1987-03-21"])
    assert (
        pseudonyms["03/21/1987"] + pseudonyms["21.03.1987"] == f"{day:%m/%d/%Y%d.%m.%Y}"
    )


def test_card_and_iban_check_digits_are_valid(pseudonyms):
    for old, new in pseudonyms.items():
        if PII_SAMPLES[old] == "card":
            luhn_terms = (
                int(digit) << position % 2
                for position, digit in enumerate(extract_digits(new)[::-1])
            )
            assert sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
        if PII_SAMPLES[old] == "iban":
            rotated = (new[4:] + new[:4]).replace(" ", "")
            assert int("".join(str(int(char, 36)) for char in rotated)) % 97 == 1


def test_reversal_requires_original_key(spark, result):
    originals, pseudonymized = zip(
        *((row.text, row.safe_text) for row in collect_sorted_by_id(result))
    )
    for key, is_restored in ((KEY, True), ("another key", False)):
        rows = collect_sorted_by_id(
            pseudonymize(create_documents_df(spark, pseudonymized), key, undo=True)
        )
        assert {row.safe_text == text for row, text in zip(rows, originals)} == {
            is_restored
        }


def test_ip_and_date_mappings_are_one_to_one(spark):
    addresses = [
        f"{n // 1000}.{n // 100 % 10}.{n // 10 % 10}.{n % 10}" for n in range(10_000)
    ]
    days = [str(date(1999, 1, 1) + timedelta(n)) for n in range(800)]
    texts = [" ".join(addresses[::2]), " ".join(addresses[1::2]), " ".join(days)]
    rows = collect_sorted_by_id(pseudonymize(create_documents_df(spark, texts), KEY))
    even_ip_pseudonyms, odd_ip_pseudonyms, date_pseudonyms = (
        row.safe_text.split() for row in rows
    )
    assert sorted(even_ip_pseudonyms + odd_ip_pseudonyms) == addresses
    assert len(set(map(date.fromisoformat, date_pseudonyms))) == len(days)


def test_detects_pii_adjacent_to_words_or_years(spark):
    templates_by_value = {
        "BE68 5390 0754 7034": ["{} BANK", "{} 20 EUR"],
        "4111 1111 1111 1111": ["in 2024 {}", "{} 2024", "1999 2000 {} 1226"],
        "2221 0000 0000 0009": ["2024 {}", "{} 1226"],
    }
    texts = [
        fmt.format(value)
        for value, templates in templates_by_value.items()
        for fmt in ["{}", *templates]
    ]
    safe_texts = {
        row.text: row.safe_text
        for row in collect_sorted_by_id(
            pseudonymize(create_documents_df(spark, texts), KEY)
        )
    }
    for value, templates in templates_by_value.items():
        assert safe_texts[value] != value
        assert [safe_texts[fmt.format(value)] for fmt in templates] == [
            fmt.format(safe_texts[value]) for fmt in templates
        ]


def test_date_pseudonyms_are_consistent_across_month_name_formats(spark, pseudonyms):
    def format_date_variants(day):
        formats = (
            f"%B {day.day}, %Y",
            f"%b {day.day}, %Y",
            f"{day.day} %B %Y",
            f"{day.day} %b %Y",
        )
        return "; ".join(map(day.strftime, formats))

    row = pseudonymize(
        create_documents_df(spark, [format_date_variants(date(1987, 3, 21))]), KEY
    ).first()
    assert row.safe_text == format_date_variants(
        date.fromisoformat(pseudonyms["1987-03-21"])
    )


def test_day_first_dates_are_permuted_within_their_domain(spark):
    days = [date(1900, 1, 1) + timedelta(n) for n in range(73_049)]
    days = [
        day
        for day in days
        if day.year < 2000 and day.day > 12 or f"{day:%m%d}" == "0229"
    ]
    values = [f"{day:%d/%m/%Y}" for day in days]
    texts = [" ".join(values[offset::12]) for offset in range(12)]
    rows = pseudonymize(create_documents_df(spark, texts), KEY).collect()
    mapping = {
        old: new
        for row in rows
        for old, new in zip(row.text.split(), row.safe_text.split())
    }
    assert sorted(mapping.values()) == sorted(values)
    assert sum(old == new for old, new in mapping.items()) < 100


def test_invalid_values_and_non_pii_text_are_unchanged(spark):
    invalid = (
        "4111111111111112 2023-02-30 DE00370400440532013000 29/02/1900 31 Apr 1999"
    )
    non_matching = "1.2.3.4.5 300.1.1.1 666-12-3456 v2.0 a4111111111111111 Page 4, 1985"
    texts = [invalid, non_matching, None, "", generate_text(1, 50_000)]
    rows = collect_sorted_by_id(
        pseudonymize(create_documents_df(spark, [*texts, "born March 5, 1987"]), KEY)
    )
    assert [(row.safe_text, row.pseudonyms) for row in rows[:-1]] == [
        (text, []) for text in texts
    ]
    assert [row.n_invalid for row in rows] == [5, 0, 0, 0, 0, 0]
    assert re.fullmatch(
        r"born (?!March 5, 1987)[A-Z][a-z]+ \d\d?, 19\d\d", rows[-1].safe_text
    )
