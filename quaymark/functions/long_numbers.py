"""Arbitrary-precision arithmetic on decimal strings, for rare values that fit no decimal type.

A number is represented as an array of signed digits, least significant first, and a scale. Carries
are propagated only when rounding or comparing, so intermediate digits can have any magnitude.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    array_repeat,
    call_function,
    coalesce,
    concat,
    length,
    lit,
    pmod,
    regexp_extract_all,
    reverse,
    size,
    split_part,
    transform,
    when,
    zip_with,
)

from quaymark.functions import let

# Extra decimal places added to every number, so there is always a sub-cent digit to round on.
PADDING = 3


def discounted_amount_differs(
    amount: Column, price: Column, quantity: Column, rate: Column
) -> Column:
    """Check whether ``amount`` and ``price * quantity * (1 - rate)`` differ when rounded to cents.

    All four inputs must be well-formed numeric strings. The result is null if any input is null.
    """
    discount_factor = _add_digit_arrays(
        _power_of_ten(_padded_scale(rate)),
        _scale_digits(_to_digit_array(rate), lit(-1)),
    )
    product = _multiply_digit_arrays(
        _multiply_digit_arrays(_to_digit_array(price), _to_digit_array(quantity)),
        discount_factor,
    )
    expected_cents = _round_to_cents(
        product, _padded_scale(price) + _padded_scale(quantity) + _padded_scale(rate)
    )
    difference = _add_digit_arrays(
        expected_cents,
        _scale_digits(
            _round_to_cents(_to_digit_array(amount), _padded_scale(amount)), lit(-1)
        ),
    )
    return let(
        difference,
        lambda diff: (_carry_out(diff) < 0)
        | (_carry_out(_scale_digits(diff, lit(-1))) < 0),
    )


def _to_digit_array(text: Column) -> Column:
    reversed_text = concat(lit("0" * PADDING), reverse(text))
    digits = regexp_extract_all(reversed_text, lit("[0-9]"), 0)
    return _scale_digits(
        digits.cast("array<bigint>"), when(text.startswith("-"), -1).otherwise(1)
    )


def _padded_scale(text: Column) -> Column:
    return length(split_part(text, lit("."), lit(2))) + PADDING


def _power_of_ten(exponent: Column) -> Column:
    return array_append(array_repeat(lit(0), exponent), 1).cast("array<bigint>")


def _scale_digits(digits: Column, factor: Column) -> Column:
    return transform(digits, lambda digit: digit * factor)


def _add_digit_arrays(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda a, b: coalesce(a + b, a, b))


def _multiply_digit_arrays(left: Column, right: Column) -> Column:
    def multiply(digits: Column) -> Column:
        def shift_and_add(acc: Column, digit: Column) -> Column:
            return _add_digit_arrays(
                array_prepend(acc, lit(0).cast("bigint")), _scale_digits(digits, digit)
            )

        return aggregate(reverse(right), array().cast("array<bigint>"), shift_and_add)

    return let(left, multiply)


def _carry_out(digits: Column) -> Column:
    """Return the carry out of the most significant digit; it is negative for negative numbers."""

    def propagate_carry(carry: Column, digit: Column) -> Column:
        return call_function("div", carry + digit - pmod(carry + digit, 10), lit(10))

    return aggregate(digits, lit(0).cast("bigint"), propagate_carry)


def _round_to_cents(digits: Column, scale: Column) -> Column:
    """Return the number in whole cents, rounded half away from zero."""

    def round_half_up(number: Column, sign: Column) -> Column:
        plus_half_cent = _add_digit_arrays(
            _scale_digits(number, sign), _scale_digits(_power_of_ten(scale - 3), lit(5))
        )
        low_digits = F.slice(plus_half_cent, 1, scale - 2)
        high_digits = F.slice(plus_half_cent, scale - 1, size(number))
        return _scale_digits(
            _add_digit_arrays(high_digits, array(_carry_out(low_digits))), sign
        )

    def round_signed(number: Column) -> Column:
        return let(
            when(_carry_out(number) < 0, -1).otherwise(1),
            lambda sign: round_half_up(number, sign),
        )

    return let(digits, round_signed)
