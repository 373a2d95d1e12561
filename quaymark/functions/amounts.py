"""Recompute an order line's exact amount from its price to audit the reported amount.

Exported prices and rates have up to ten decimal places. The product of three such numbers exceeds
Spark's maximum decimal precision, and intermediate rounding could change the rounded cent value.
"""

from collections import defaultdict
from decimal import Decimal
from functools import reduce
from itertools import product
from operator import add, mul

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, coalesce, floor, lit, transform, when

# The type of every operand: ten digits on either side of the decimal point.
OPERAND_TYPE = "decimal(20,10)"
# Matches numbers that need no rounding when cast to OPERAND_TYPE.
OPERAND_PATTERN = r"\A-?[0-9]+(\.[0-9]{1,10})?\z"


def rounded_net_amount(
    price: Column,
    quantity: Column,
    rate: Column | None = None,
    discount: Column | None = None,
) -> Column:
    """Compute ``price * quantity * (1 - rate) - discount``, rounding only the result to cents."""
    factors = [price, quantity]
    # Fast path: typical operands fit narrower types that Spark can multiply without rounding.
    integer_quantity = when(
        quantity == floor(quantity), quantity.try_cast("decimal(6,0)")
    )
    fast_product = price.try_cast("decimal(17,10)") * integer_quantity
    if rate is not None:
        factors.append(1 - rate)
        fast_product = fast_product * (1 - rate).try_cast("decimal(11,10)")
    # Bind the factors once in a lambda; inlining them would repeat each expression many times.
    operands = array(array(*factors))
    fallback_product = transform(
        operands,
        lambda arr: _high_precision_product([arr[i] for i in range(len(factors))]),
    )
    amounts = [fast_product, fallback_product[0]]
    if discount is not None:
        amounts = [amount - discount for amount in amounts]
    return coalesce(*(F.round(amount, 2) for amount in amounts))


def _high_precision_product(factors: list[Column]) -> Column:
    """Multiply two or three operands to ten decimal places, appending a 5 if more digits follow.

    This sticky digit is enough for correct rounding. Integer and fractional parts are multiplied
    separately and summed from the least significant terms, so no step exceeds 38 digits.
    """
    parts = [
        (
            floor(factor).cast("decimal(11,0)"),
            (factor - floor(factor)).cast("decimal(10,10)"),
        )
        for factor in factors
    ]
    terms_by_scale = defaultdict(list)
    for fraction_mask in product((0, 1), repeat=len(factors)):
        selected_parts = (part[index] for part, index in zip(parts, fraction_mask))
        terms_by_scale[10 * sum(fraction_mask)].append(reduce(mul, selected_parts))

    carry = lit(0)
    for scale in range(10 * len(factors), 10, -10):
        total = reduce(add, terms_by_scale[scale]) + carry
        carry = (floor(total, scale - 10) + ceil(total, scale - 10)) * Decimal("0.5")
    integer_sum, scale_10_sum = (
        reduce(add, terms_by_scale[scale]) for scale in (0, 10)
    )
    return (
        integer_sum.try_cast("decimal(24,0)")
        + scale_10_sum.cast("decimal(34,10)")
        + carry
    )
