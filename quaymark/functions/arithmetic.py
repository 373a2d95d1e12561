"""Deterministic division helpers that never fail on a zero divisor.

There are two conventions. Dashboard measures are unrounded ratios and return 0 for a zero or null
divisor. Reports round half away from zero to two decimal places and return null instead.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import lit, try_divide, when, zeroifnull

from quaymark.functions import ColumnOrName, as_column

MONEY_TOTAL_TYPE = "decimal(22,2)"
MEAN_TYPE = "decimal(12,2)"
PERCENTAGE_TYPE = "decimal(5,2)"


def ratio(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the unrounded quotient for a measure, or 0 for a zero or null divisor.

    Stored amounts have at most four decimal places. Scaling them to integers before casting to
    double ensures that equal fractions produce equal doubles, so they tie when ranked.
    """
    dividend = as_column(dividend)
    divisor = as_column(divisor)
    scale = lit(Decimal(10_000))
    quotient = (dividend * scale).cast("double") / (divisor * scale).cast("double")
    return when(divisor != 0, quotient).otherwise(0.0)


def growth_rate(current: ColumnOrName, prior: ColumnOrName) -> Column:
    """Return the change as a fraction of the prior value. A null current value counts as 0."""
    return ratio(zeroifnull(current) - as_column(prior), prior)


def rounded_quotient(
    dividend: ColumnOrName, divisor: ColumnOrName, sql_type: str = MONEY_TOTAL_TYPE
) -> Column:
    """Divide using decimal arithmetic for reports; return null for a zero or null divisor."""
    return try_divide(as_column(dividend) * Decimal(1), divisor).try_cast(sql_type)


def percentage(
    part: ColumnOrName, total: ColumnOrName, sql_type: str = PERCENTAGE_TYPE
) -> Column:
    """Return ``part`` as a percentage of ``total``, using the report rounding convention."""
    return try_divide(as_column(part) * Decimal(100), total).try_cast(sql_type)
