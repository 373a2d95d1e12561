"""Approximate profiling with mergeable sketches: one scan, shuffle size independent of row count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_percentile,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    lit,
    posexplode,
    when,
    xxhash64,
)

from quaymark.functions.parsing import parse_number
from quaymark.operators.reshape import explode_rows

# 2^14 registers give a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of an estimated quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
AMOUNT_COLUMNS = ("sales", "order_item_quantity", "order_item_product_price")
PERCENTILES = (1, 25, 50, 75, 99)


def estimate_column_cardinality(raw: DataFrame) -> DataFrame:
    """Return each column's exact non-null count and a HyperLogLog estimate of its distinct count.

    Values are hashed first because the sketch ignores empty strings.
    """
    hashes = raw.select(
        *(when(isnotnull(name), xxhash64(name)).alias(name) for name in raw.columns)
    )
    column_metrics = (
        {
            "column_name": lit(name),
            "non_null_count": count(name),
            "approx_distinct": hll_sketch_estimate(hll_sketch_agg(name, SKETCH_BITS)),
        }
        for name in raw.columns
    )
    return explode_rows(hashes, column_metrics)


def estimate_quantiles(
    raw: DataFrame,
    columns: Sequence[str] = AMOUNT_COLUMNS,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate percentiles of the parseable numeric values in string columns."""
    numbers = raw.select(
        *(parse_number(name, "double").alias(name) for name in columns)
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    sketches = (
        {
            "column_name": lit(name),
            "value_count": count(name),
            "found": approx_percentile(name, probabilities, QUANTILE_ACCURACY),
        }
        for name in columns
    )
    estimate = get("found", "place").alias("approx_value")
    return (
        explode_rows(numbers, sketches)
        .select("*", posexplode(lit(list(percentiles))).alias("place", "percentile"))
        .select("column_name", "percentile", "value_count", estimate)
    )
