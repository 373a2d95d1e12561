"""Compute the exact median of an arbitrarily large column without a full sort."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    when,
)

SKETCH_ACCURACY = 10_000
MAX_CANDIDATES = 100_000


def exact_median(
    df: DataFrame, output_col: str, max_candidates: int = MAX_CANDIDATES
) -> DataFrame:
    """Return one row with the median of the only column of ``df``, a double. Nulls are ignored.

    A quantile sketch with a guaranteed rank error gives lower and upper bounds on the median.
    Clamping values to those bounds preserves the median and leaves at most ``max_candidates``
    values between them, so the median can be found from cumulative counts. For very large inputs,
    the bounds are narrowed iteratively.
    """
    value = col("value")
    df = df.toDF("value").filter(value.isNotNull())
    low, high = _find_median_bounds(df, max_candidates)
    grouped = df.groupBy(least(greatest(value, lit(low)), lit(high)).alias("value"))
    cumulative = grouped.count().select(
        "value",
        F.sum("count").over(Window.orderBy("value")).alias("up_to"),
        F.sum("count").over(Window.partitionBy()).alias("total"),
    )
    lower_median = F.min(when(2 * cumulative.up_to >= cumulative.total, value))
    upper_median = F.min(when(2 * cumulative.up_to > cumulative.total, value))
    return cumulative.agg(((lower_median + upper_median) / 2).alias(output_col))


def _find_median_bounds(df: DataFrame, max_candidates: int) -> tuple[float, float]:
    """Find bounds on the middle values with at most ``max_candidates`` rows strictly between."""
    value = col("value")
    low, high = float("-inf"), float("inf")
    target_quantile, margin = 0.5, 3 / SKETCH_ACCURACY
    candidates = df
    while True:
        quantiles = [
            max(target_quantile - margin, 0.0),
            min(target_quantile + margin, 1.0),
        ]
        sketch = approx_percentile(value, quantiles, SKETCH_ACCURACY)
        num_candidates, bounds = candidates.agg(count(value), sketch).first()
        if not num_candidates:
            return low, high
        low = bounds[0] if quantiles[0] > 0 else low
        high = bounds[1] if quantiles[1] < 1 else high
        if 3 * margin * num_candidates <= max_candidates:
            return low, high

        is_between = (value > low) & (value < high)
        num_values, num_at_or_below, num_between = df.agg(
            count(value), count_if(value <= low), count_if(is_between)
        ).first()
        if num_between <= max_candidates:
            return low, high
        candidates = df.filter(is_between)
        target_quantile = min(
            max((num_values / 2 - num_at_or_below) / num_between, 0.0), 1.0
        )
