"""Replace PII such as ID numbers, dates and email addresses with format-preserving pseudonyms.

A value that passes its format's validation is parsed into a list of mixed-radix numerals. A keyed
Feistel network encrypts the list (Bellare et al., "Format-Preserving Encryption", 2009), and the
result is written back in the original layout with recomputed check digits. Pseudonyms are therefore
valid values, consistent across documents, collision-free and reversible with the key. No lookup
table or shuffle is needed: the operator is a single expression of Spark built-in functions.
"""

import re
from calendar import monthrange
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    char,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_diff,
    format_string,
    greatest,
    left,
    lit,
    lower,
    make_date,
    pmod,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sequence,
    sha2,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    try_to_date,
    when,
    xxhash64,
    zip_with,
)

from quaymark.functions import let, alias_columns
from quaymark.llm.tasks import array_literal, sanitize_text, with_struct_fields

FEISTEL_ROUNDS = 10
DIGIT, ALPHANUMERIC = "[0-9]", "[0-9A-Za-z]"
# Lookarounds that prevent matches inside a word or a longer dotted number.
BEFORE = r"(?<![0-9A-Za-z])(?<![0-9]\.)"
AFTER = r"(?![0-9A-Za-z]|\.[0-9])"
YEAR_PATTERN = "(?:19|20)[0-9]{2}"
MONTHS = """
    January February March April May June July August September October November December
""".split()
# Country codes by IBAN length, per ISO 13616.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST",
    26: "IS|TR",
    27: "BI|DJ|FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}
# Leading digits used by the payment card networks.
CARD_PREFIX_PATTERN = "(?:2[2-7]|[3-6])"


@dataclass(frozen=True)
class PiiFormat:
    """Rules to match and validate one kind of PII, and to convert it to and from numerals.

    ``pattern`` must have no capturing groups. ``context`` returns a preserved part of the value
    that acts as the cipher's tweak: it selects the permutation together with the kind and the key.
    """

    kind: str
    pattern: str
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]
    is_valid: Callable[[Column], Column] = lambda value: lit(True)
    context: Callable[[Column], Column] = lambda value: lit("")


def _numeral(number: Column, radix: Column | int) -> Column:
    return struct(*alias_columns(number=number.cast("int"), radix=lit(radix)))


def _extract_symbols(value: Column, pattern: str) -> Column:
    return regexp_extract_all(value, lit(pattern), 0)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _decimal_numerals(value: Column) -> Column:
    return transform(_extract_symbols(value, DIGIT), lambda digit: _numeral(digit, 10))


def _concat_digits(numbers: Column) -> Column:
    return concat_ws("", numbers.cast("array<string>"))


def _interleave(separators: Column, tokens: Column) -> Column:
    return concat_ws(
        "", zip_with(separators, tokens, lambda sep, token: concat_ws("", sep, token))
    )


def _replace_digits(value: Column, digits: Column) -> Column:
    """Replace the digits in ``value`` with ``digits``, preserving all other characters."""
    return _interleave(split(value, DIGIT), _extract_symbols(digits, DIGIT))


def _luhn_digit(payload: Column) -> Column:
    def apply_weight(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 0, doubled).otherwise(digit).cast("int")

    terms = transform(reverse(_extract_symbols(payload, DIGIT)), apply_weight)
    return pmod(aggregate(terms, lit(0), lambda acc, term: acc - term), 10).cast(
        "string"
    )


def _with_luhn_digit(value: Column, numbers: Column) -> Column:
    payload = concat(value.substr(1, 2), _concat_digits(numbers))
    return _replace_digits(value, concat(payload, _luhn_digit(payload)))


def _iban_check_digits(country: Column, account: Column) -> Column:
    def update_remainder(remainder: Column, symbol: Column) -> Column:
        return concat(remainder.cast("string"), conv(symbol, 36, 10)).cast("int") % 97

    symbols = _extract_symbols(concat(account, country, lit("00")), ALPHANUMERIC)
    return format_string("%02d", 98 - aggregate(symbols, lit(0), update_remainder))


def _iban_account(value: Column) -> Column:
    return substr(value, lit(5))


def _with_iban_check(value: Column, numbers: Column) -> Column:
    country = value.substr(1, 2)
    account = _replace_digits(_iban_account(value), _concat_digits(numbers))
    return concat(country, _iban_check_digits(country, account), account)


def _extract_digit_field(value: Column, offset_from_end: int, length: int) -> Column:
    return _extract_digits(value).substr(-offset_from_end, length).cast("int")


def _parse_american_phone(value: Column) -> Column:
    area = _extract_digit_field(value, 10, 3)
    exchange = _extract_digit_field(value, 7, 3)
    line = _extract_digit_field(value, 4, 4)
    return array(
        _numeral(area - 200, 800), _numeral(exchange - 200, 800), _numeral(line, 10_000)
    )


def _format_american_phone(value: Column, numbers: Column) -> Column:
    digits = format_string("1%d%d%04d", numbers[0] + 200, numbers[1] + 200, numbers[2])
    return _replace_digits(value, right(digits, F.length(_extract_digits(value))))


def _parse_social_security(value: Column) -> Column:
    area = _extract_digit_field(value, 9, 3)
    group = _extract_digit_field(value, 6, 2)
    serial = _extract_digit_field(value, 4, 4)
    area = area - 1 - (area > 666).cast("int")
    return array(
        _numeral(area, 898), _numeral(group - 1, 99), _numeral(serial - 1, 9999)
    )


def _format_social_security(_: Column, numbers: Column) -> Column:
    area = numbers[0] + 1 + (numbers[0] + 1 >= 666).cast("int")
    return format_string("%03d-%02d-%04d", area, numbers[1] + 1, numbers[2] + 1)


def _octet_lower_bound(num_digits: Column) -> Column:
    """Return the smallest octet with more than ``num_digits`` digits, to preserve octet widths."""
    return lit([0, 10, 100, 256])[num_digits]


def _parse_ip_address(value: Column) -> Column:
    def to_numeral(octet: Column) -> Column:
        lower_bound = _octet_lower_bound(F.length(octet) - 1)
        return _numeral(
            octet.cast("int") - lower_bound,
            _octet_lower_bound(F.length(octet)) - lower_bound,
        )

    return transform(split(value, r"\."), to_numeral)


def _format_ip_address(value: Column, numbers: Column) -> Column:
    def format_octet(original: Column, number: Column) -> Column:
        return (number + _octet_lower_bound(F.length(original) - 1)).cast("string")

    return concat_ws(".", zip_with(split(value, r"\."), numbers, format_octet))


def _character_class_base(symbol: Column) -> Column:
    return (
        when(symbol >= "a", ord("a")).when(symbol >= "A", ord("A")).otherwise(ord("0"))
    )


def _parse_email(value: Column) -> Column:
    def to_numeral(symbol: Column) -> Column:
        radix = when(symbol >= "A", 26).otherwise(10)
        return _numeral(F.ascii(symbol) - _character_class_base(symbol), radix)

    return transform(
        _extract_symbols(substring_index(value, "@", 1), ALPHANUMERIC), to_numeral
    )


def _format_email(value: Column, numbers: Column) -> Column:
    def format_symbol(original: Column, number: Column) -> Column:
        return coalesce(char(number + _character_class_base(original)), original)

    symbols = zip_with(_extract_symbols(value, ALPHANUMERIC), numbers, format_symbol)
    return _interleave(split(value, ALPHANUMERIC), symbols)


def _format_date_like(value: Column, date: Column, layout: str) -> Column:
    padded_layout = re.sub(r"\b[Md]\b", r"\g<0>\g<0>", layout)
    is_padded = F.length(_extract_digits(value)) == 8
    return when(is_padded, F.date_format(date, padded_layout)).otherwise(
        F.date_format(date, layout)
    )


def date_format(layout: str) -> PiiFormat:
    """Build a format for valid dates from 1900 to 2099 in a layout such as ``d.M.yyyy``.

    Dates are permuted within their century and get the same pseudonym in every layout. The output
    is zero-padded if the original day and month both had two digits.
    """
    number_pattern = "[0-9]{1,2}"
    month_names, month_abbrs = (
        "|".join(month[:length] for month in MONTHS) for length in (None, 3)
    )
    fields = {
        "yyyy": YEAR_PATTERN,
        "MMMM": month_names,
        "MMM": month_abbrs,
        "M": number_pattern,
        "d": number_pattern,
    }
    pattern = re.sub(
        "|".join(fields), lambda match: f"(?:{fields[match[0]]})", re.escape(layout)
    )

    def parse_date(value: Column) -> Column:
        return try_to_date(value, layout)

    def get_century_start(value: Column) -> Column:
        return make_date(
            F.year(parse_date(value)) - F.year(parse_date(value)) % 100, lit(1), lit(1)
        )

    def get_radices(value: Column) -> Column:
        # The 1900s have 92 * 397 days and the 2000s have 75 * 487.
        return when(F.year(parse_date(value)) < 2000, lit([92, 397])).otherwise(
            lit([75, 487])
        )

    def read(value: Column) -> Column:
        day_offset = date_diff(parse_date(value), get_century_start(value))
        radices = get_radices(value)
        return array(
            _numeral(day_offset / radices[1], radices[0]),
            _numeral(day_offset % radices[1], radices[1]),
        )

    def write(value: Column, numbers: Column) -> Column:
        new_date = date_add(
            get_century_start(value), numbers[0] * get_radices(value)[1] + numbers[1]
        )
        return _format_date_like(value, new_date, layout)

    return PiiFormat(
        "date",
        rf"{pattern}(?![0-9])",
        read,
        write,
        is_valid=lambda value: parse_date(value).isNotNull(),
        context=lambda value: get_century_start(value).cast("string"),
    )


def _day_first_format() -> PiiFormat:
    """Build a format for unambiguously day-first dates, such as 25/12/1990.

    These dates are permuted among themselves so that their pseudonyms cannot be parsed as
    month-first dates. Leap days map to leap days.
    """
    layout = "d/M/yyyy"
    month_lengths = {month: monthrange(1999, month)[1] for month in range(1, 13)}
    month_days = [
        100 * month + day
        for month, last_day in month_lengths.items()
        for day in range(13, last_day + 1)
    ]

    def parse_date_parts(value: Column) -> tuple[Column, Column, Column]:
        """Return the year, its candidate replacement years, and the month and day as MMDD."""
        date = try_to_date(value, layout)
        year = F.year(date)
        month_day = 100 * F.month(date) + F.day(date)
        first_year = year - year % 100
        leap_years = sequence(greatest(first_year, lit(1904)), first_year + 99, lit(4))
        candidate_years = when(month_day == 229, leap_years).otherwise(
            sequence(first_year, first_year + 99)
        )
        return year, candidate_years, month_day

    def get_candidate_days(month_day: Column) -> Column:
        return when(month_day == 229, array(month_day)).otherwise(
            array_literal(month_days)
        )

    def read(value: Column) -> Column:
        year, candidate_years, month_day = parse_date_parts(value)
        fields = ((year, candidate_years), (month_day, get_candidate_days(month_day)))
        return array(
            *(
                _numeral(array_position(domain, field) - 1, size(domain))
                for field, domain in fields
            )
        )

    def write(value: Column, numbers: Column) -> Column:
        _, candidate_years, month_day = parse_date_parts(value)
        new_month_day = get_candidate_days(month_day)[numbers[1]]
        new_date = make_date(
            candidate_years[numbers[0]],
            (new_month_day / 100).cast("int"),
            new_month_day % 100,
        )
        return _format_date_like(value, new_date, layout)

    pattern = rf"(?:1[3-9]|2[0-9]|3[01])/[0-9]{{1,2}}/{YEAR_PATTERN}(?![0-9])"
    return replace(date_format(layout), pattern=pattern, read=read, write=write)


OCTET_PATTERN = "(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
EMAIL = PiiFormat(
    "email",
    r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+@(?:[\p{L}\p{N}-]++\.){1,127}\p{L}{2,}",
    _parse_email,
    _format_email,
    context=lambda value: lower(substring_index(value, "@", -1)),
)
# Match known countries by exact length so the next word is not consumed. For other countries,
# the match ends at the last character group.
IBAN_PATTERNS = [
    *(
        f"(?:{codes})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}"
        for n, codes in IBAN_COUNTRIES.items()
    ),
    "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9][A-Z0-9]{0,2})?",
]
IBAN = PiiFormat(
    "iban",
    f"(?=[A-Z]{{2}}[0-9])(?:{'|'.join(IBAN_PATTERNS)}){AFTER}",
    lambda value: _decimal_numerals(_iban_account(value)),
    _with_iban_check,
    lambda iban: iban.substr(3, 2)
    == _iban_check_digits(iban.substr(1, 2), _iban_account(iban)),
    context=lambda value: value.substr(1, 2),
)
CARD = PiiFormat(
    "card",
    # Skip the first of five digit groups if it has no card network prefix (e.g. a year).
    f"(?!(?!{CARD_PREFIX_PATTERN})[0-9]{{4}}(?:[ -][0-9]{{4}}){{4}}{AFTER})"
    r"(?:[0-9]{13,19}|[0-9]{4}(?:(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{5}))"
    + AFTER,
    lambda value: _decimal_numerals(value.substr(lit(3), F.length(value) - 3)),
    _with_luhn_digit,
    lambda value: value.substr(-1, 1) == _luhn_digit(left(value, F.length(value) - 1)),
    context=lambda value: value.substr(1, 2),
)
AMERICAN_PHONE = PiiFormat(
    "phone",
    r"(?:\+1[2-9][0-9]{2}[2-9][0-9]{6}|(?:\+?1[ .-]?)?(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-])"
    rf"[2-9][0-9]{{2}}[ .-][0-9]{{4}}){AFTER}",
    _parse_american_phone,
    _format_american_phone,
)
INTERNATIONAL_PHONE = PiiFormat(
    "phone",
    rf"\+[2-9](?:[ ()-]{{0,2}}[0-9]){{7,14}}{AFTER}",
    lambda value: _decimal_numerals(substr(_extract_digits(value), lit(3))),
    lambda value, numbers: _replace_digits(
        value, concat(_extract_digits(value).substr(1, 2), _concat_digits(numbers))
    ),
    context=lambda value: _extract_digits(value).substr(1, 2),
)
SOCIAL_SECURITY = PiiFormat(
    "ssn",
    rf"(?!000|666)[0-8][0-9]{{2}}-(?!00)[0-9]{{2}}-(?!0000)[0-9]{{4}}{AFTER}",
    _parse_social_security,
    _format_social_security,
)
IP_ADDRESS = PiiFormat(
    "ip",
    rf"{OCTET_PATTERN}(?:\.{OCTET_PATTERN}){{3}}{AFTER}",
    _parse_ip_address,
    _format_ip_address,
)
NUMERIC_DATE_LAYOUTS = ("yyyy-M-d", "yyyy/M/d", "M/d/yyyy", "d.M.yyyy")
MONTH_NAME_DATE_LAYOUTS = ("MMMM d, yyyy", "d MMMM yyyy", "MMM d, yyyy", "d MMM yyyy")
DATE_FORMATS = [
    _day_first_format(),
    *map(date_format, NUMERIC_DATE_LAYOUTS + MONTH_NAME_DATE_LAYOUTS),
]
FORMATS = (
    EMAIL,
    IBAN,
    CARD,
    AMERICAN_PHONE,
    INTERNATIONAL_PHONE,
    SOCIAL_SECURITY,
    IP_ADDRESS,
)


def pseudonymize(
    docs: DataFrame,
    key: str,
    formats: Sequence[PiiFormat] = (*FORMATS, *DATE_FORMATS),
    undo: bool = False,
    text_col: str = "text",
) -> DataFrame:
    """Pseudonymize PII, adding ``safe_text``, ``pseudonyms`` as (kind, value), and ``n_invalid``.

    ``n_invalid`` counts matches that fail validation and are left unchanged, such as a number that
    fails the Luhn check or February 30. Cards keep their first two digits, phone numbers their
    country code, IBANs their letters, and email addresses their domain and non-ASCII characters.
    Passing ``undo`` with the same key restores the original values, though dates may be padded or
    abbreviated differently. Null and empty texts are unchanged. Rows are processed independently,
    and existing columns with the output names are overwritten.

    The key is embedded in the query plan, so it is visible to anyone who can read plans or event
    logs.
    """
    if not key:
        raise ValueError("the key must not be empty")
    pii_pattern = f"{BEFORE}(?:{'|'.join(fmt.pattern for fmt in formats)})"

    def dispatch(
        format_index: Column, build_expr: Callable[[PiiFormat], Column]
    ) -> Column:
        return coalesce(
            *(when(format_index == i, build_expr(fmt)) for i, fmt in enumerate(formats))
        )

    def apply_cipher(value: Column, format_index: Column) -> Column:
        kind = lit([fmt.kind for fmt in formats])[format_index]
        context = dispatch(format_index, lambda fmt: fmt.context(value))
        secret = concat_ws("\0", lit(key), kind, context)
        numerals = dispatch(format_index, lambda fmt: fmt.read(value))
        numbers = let(
            secret, lambda bound_secret: _feistel(numerals, bound_secret, undo)
        )
        formatted = let(
            numbers,
            lambda permuted: dispatch(
                format_index, lambda fmt: fmt.write(value, permuted)
            ),
        )
        is_valid = dispatch(format_index, lambda fmt: fmt.is_valid(value))
        return when(is_valid, struct(*alias_columns(kind=kind, value=formatted)))

    def pseudonymize_value(value: Column) -> Column:
        format_matches = array(
            *(value.rlike(rf"^(?:{fmt.pattern})\z") for fmt in formats)
        )
        return let(
            array_position(format_matches, True) - 1,
            lambda format_index: apply_cipher(value, format_index),
        )

    def build_result(matches: Column, replacements: Column) -> Column:
        output_values = zip_with(
            replacements, matches, lambda new, old: coalesce(new["value"], old)
        )
        rewritten = _interleave(
            split(sanitize_text(text_col), pii_pattern), output_values
        )
        return struct(
            *alias_columns(
                safe_text=when(size(matches) > 0, rewritten).otherwise(col(text_col)),
                pseudonyms=array_compact(replacements),
                n_invalid=size(matches) - size(array_compact(replacements)),
            )
        )

    def replace_matches(matches: Column) -> Column:
        return let(
            transform(matches, pseudonymize_value),
            lambda replacements: build_result(matches, replacements),
        )

    # Prefilter on a digit or "@": every match has one, and this is far cheaper than the full regex.
    candidate_text = when(
        sanitize_text(text_col).rlike("[0-9@]"), sanitize_text(text_col)
    ).otherwise("")
    return with_struct_fields(
        docs, let(_extract_symbols(candidate_text, pii_pattern), replace_matches)
    )


def _feistel(numerals: Column, secret: Column, undo: bool) -> Column:
    """Alternately shift the even- and odd-indexed numerals by a keyed hash of the other half."""

    def apply_round(state: Column, round_index: Column) -> Column:
        def shift(numeral: Column, index: Column, digest: Column) -> Column:
            offset = pmod(xxhash64(digest, index), numeral.radix) * (-1 if undo else 1)
            shifted = _numeral(
                pmod(numeral.number + offset, numeral.radix), numeral.radix
            )
            return when((index + round_index) % 2 == 0, shifted).otherwise(numeral)

        fixed_half = F.filter(
            state["number"], lambda _, index: (index + round_index) % 2 == 1
        )
        message = concat_ws(
            "\0", secret, round_index, fixed_half.cast("string"), size(state)
        )
        return let(
            sha2(message, 384),
            lambda digest: transform(
                state, lambda numeral, index: shift(numeral, index, digest)
            ),
        )

    rounds = lit(sorted(range(FEISTEL_ROUNDS), reverse=undo))
    return aggregate(rounds, numerals, apply_round)["number"]
