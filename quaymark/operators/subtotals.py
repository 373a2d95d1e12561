"""Subtotals with distinct counts of entities, such as orders or customers, that can span groups."""

from collections.abc import Collection, Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, when

from quaymark.functions import alias_columns

GroupingSet = Collection[str]


def cube_grouping_sets(columns: Sequence[str]) -> list[GroupingSet]:
    """Return all subsets of ``columns``, matching the grouping sets of a SQL CUBE."""
    return [
        subset
        for size in range(len(columns) + 1)
        for subset in combinations(columns, size)
    ]


def get_subtotal_keys(by: Sequence[str]) -> list[str]:
    """Return a subtotal's key columns: the ``by_<column>`` flags and the grouping columns."""
    return [*(f"by_{column}" for column in by), *by]


def compute_entity_subtotals(
    df: DataFrame,
    entity_col: str,
    by: Sequence[str],
    groupings: Sequence[GroupingSet],
    sums: Mapping[str, Column],
    counts: Mapping[str, Column],
) -> DataFrame:
    """Compute ``row_count``, sums and distinct entity counts for each group of each grouping set.

    ``sums`` holds row-level expressions to sum. ``counts`` holds conditions on an entity's own
    ``sums`` within the subtotal; each matching entity is counted once, with null as one entity.

    GROUPING SETS with a distinct count would shuffle every row once per grouping set. Instead, rows
    are pre-aggregated per entity at the finest grain. Entities that fall in a single group, as most
    orders do, are additive. Only the rest are replicated per grouping set, within their partition.
    """
    keys, sums = get_subtotal_keys(by), {"row_count": lit(1), **sums}
    sum_aggs = [F.sum(name).alias(name) for name in sums]
    count_aggs = [count_if(condition).alias(name) for name, condition in counts.items()]

    entity_sums = (
        df.select(entity_col, *by, *alias_columns(**sums))
        .groupBy(entity_col, *by)
        .agg(*sum_aggs)
    )
    entity_sums = entity_sums.withColumn(
        "is_split", count("*").over(Window.partitionBy(entity_col)) > 1
    )
    single_group_totals = (
        entity_sums.filter(~col("is_split")).groupBy(*by).agg(*sum_aggs, *count_aggs)
    )
    multi_group_totals = (
        _expand_grouping_sets(entity_sums.filter("is_split"), by, groupings)
        .groupBy(entity_col, *keys)
        .agg(*sum_aggs)
        .groupBy(*keys)
        .agg(*sum_aggs, *count_aggs)
    )
    return (
        multi_group_totals.unionByName(
            _expand_grouping_sets(single_group_totals, by, groupings)
        )
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in [*sums, *counts]))
    )


def _expand_grouping_sets(
    df: DataFrame, by: Sequence[str], groupings: Sequence[GroupingSet]
) -> DataFrame:
    """Replicate each row per grouping set, setting the ``by`` columns outside that set to null."""
    bits = {column: 1 << index for index, column in enumerate(by)}
    masks = lit([sum(bits[column] for column in grouping) for grouping in groupings])
    columns = {}
    for column, bit in bits.items():
        is_grouped = col("_mask").bitwiseAND(bit) != 0
        columns |= {f"by_{column}": is_grouped, column: when(is_grouped, col(column))}
    return df.withColumn("_mask", explode(masks)).withColumns(columns).drop("_mask")
