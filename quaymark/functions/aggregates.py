"""Aggregates that differ from Spark's built-ins in null handling or rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

from quaymark.functions import ColumnOrName
from quaymark.functions.arithmetic import MEAN_TYPE, ratio, rounded_quotient


def count_distinct_values(column: str, where: str | None = None) -> Column:
    """Count distinct values, including null, in the rows matching an optional SQL predicate.

    The aggregate FILTER clause is only available in SQL. With it, all distinct counts of a column
    share one copy of the rows, whereas ``count_distinct(when(...))`` would shuffle an extra copy.
    """
    filter_clause = f"FILTER (WHERE {where})" if where else ""
    return expr(
        f"count(DISTINCT {column}) {filter_clause} + nvl(max(int({column} IS NULL)) {filter_clause}, 0)"
    )


def exact_mean(column: ColumnOrName) -> Column:
    """Return the mean as a double, using an exact sum so the result is independent of row order."""
    count = F.count(column)
    return when(count > 0, ratio(F.sum(column), count))


def rounded_mean(column: ColumnOrName) -> Column:
    """Return the mean to two decimal places, rounded half away from zero."""
    return rounded_quotient(F.sum(column), F.count(column), MEAN_TYPE)
