"""Precomputed cube of headline measures for every combination of dashboard slicers.

Distinct order and customer counts are non-additive, so a dashboard cannot derive subtotals from
the finest grain. With this table, every slicer selection is a single-row lookup.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from quaymark.functions.arithmetic import MONEY_TOTAL_TYPE, ratio
from quaymark.layers.star import Star, is_not_returned_or_cancelled
from quaymark.measures.totals import FAILS_OTIF
from quaymark.operators.joins import left_join_null_safe
from quaymark.operators.subtotals import (
    compute_entity_subtotals,
    cube_grouping_sets,
    get_subtotal_keys,
)

SEGMENT = "customer_segment"
SLICERS = ("year", "market", SEGMENT, "shipping_mode")
FLAG_ALIASES = {"by_customer_segment": "by_segment", "by_shipping_mode": "by_mode"}


def headline_cube(star: Star) -> DataFrame:
    """Return one row per slicer combination, with each slicer set to a value or unfiltered."""
    join_keys = get_subtotal_keys(SLICERS)
    cube = left_join_null_safe(
        _compute_order_subtotals(star), _compute_customer_subtotals(star), join_keys
    )
    return cube.select(
        *join_keys,
        cube.sales.cast(MONEY_TOTAL_TYPE).alias("total_sales"),
        cube.profit.cast(MONEY_TOTAL_TYPE).alias("total_profit"),
        cube.row_count.alias("total_order_items"),
        "total_orders",
        "total_customers",
        ratio("profit", "sales").alias("profit_margin"),
        ratio("late_items", "kept_items").alias("late_delivery_rate"),
        ratio("otif_orders", "total_orders").alias("otif_rate"),
    ).withColumnsRenamed(FLAG_ALIASES)


def _compute_order_subtotals(star: Star) -> DataFrame:
    return compute_entity_subtotals(
        star.lines(*SLICERS),
        "order_id",
        by=SLICERS,
        groupings=cube_grouping_sets(SLICERS),
        sums={
            "sales": col("net_sales"),
            "profit": col("profit_per_order"),
            "kept_items": is_not_returned_or_cancelled().cast("int"),
            "late_items": (
                is_not_returned_or_cancelled() & col("is_late_delivery")
            ).cast("int"),
            "failed_items": expr(FAILS_OTIF).cast("int"),
        },
        counts={"total_orders": lit(True), "otif_orders": col("failed_items") == 0},
    )


def _compute_customer_subtotals(star: Star) -> DataFrame:
    """Count distinct customers per slicer combination.

    Each customer has one segment, so the segment is joined after deduplication and the counts are
    additive across segments.
    """
    other_slicers = [name for name in SLICERS if name != SEGMENT]
    customers = (
        star.lines(*other_slicers).select("customer_key", *other_slicers).distinct()
    )
    segment_counts = compute_entity_subtotals(
        star.describe(customers, [SEGMENT]),
        "customer_key",
        by=SLICERS,
        groupings=[
            (*grouping, SEGMENT) for grouping in cube_grouping_sets(other_slicers)
        ],
        sums={},
        counts={"customers": lit(True)},
    )
    other_keys = get_subtotal_keys(other_slicers)
    keys_with_segment = [*other_keys, SEGMENT]
    return segment_counts.groupingSets(
        [keys_with_segment, other_keys], *keys_with_segment
    ).agg(
        (F.grouping(SEGMENT) == 0).alias(f"by_{SEGMENT}"),
        F.sum("customers").alias("total_customers"),
    )
