"""Unpivot and combine DataFrames so that multiple checks or metrics can share one scan."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, inline, struct

from quaymark.functions import ColumnOrName, alias_columns


def explode_rows(
    df: DataFrame,
    row_specs: Iterable[Mapping[str, ColumnOrName]],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Explode each row into one row per ``{name: column}`` mapping, retaining the ``keep`` columns.

    Unlike ``unpivot``, this supports any number of output columns and preserves partitioning.
    """
    return df.select(
        *keep, inline(array(*(struct(*alias_columns(**spec)) for spec in row_specs)))
    )


def unpivot_columns(
    df: DataFrame, columns: Iterable[str], value_col: str = "raw_value"
) -> DataFrame:
    """Unpivot ``columns`` to long format, with a ``column_name`` column and a value column."""
    return df.unpivot([], list(columns), "column_name", value_col)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def coalesce_rows_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge rows that populate different columns into one row per key, avoiding an outer join."""
    value_cols = (name for name in df.columns if name not in keys)
    return df.groupBy(*keys).agg(*(F.max(name).alias(name) for name in value_cols))


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row."""
    return coalesce_rows_by_key(union_by_name(*summaries), [])


def value_counts(df: DataFrame) -> DataFrame:
    """Return each distinct row with its number of occurrences as ``row_count``."""
    return df.groupBy(*df.columns).agg(count("*").alias("row_count"))
