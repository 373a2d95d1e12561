"""Reporting interface to the star schema: fact rows joined to the requested attributes."""

from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, field, replace
from datetime import date, timedelta
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quaymark.functions import ColumnOrName
from quaymark.functions.dates import (
    CALENDAR_ATTRIBUTES,
    Calendar,
    python_date_key,
    key_to_date,
    month_key,
)
from quaymark.layers.dimensions import DIMENSIONS, Dimension
from quaymark.operators.joins import (
    hot_keys,
    is_broadcastable,
    lookup_join,
    salted_join,
)
from quaymark.sources import storage
from quaymark.sources.schemas import FACT_SCHEMA
from quaymark.sources.warehouse import MONTH_COLUMN, Warehouse, read_table, table_path

FACT_TABLE = "fact_order_items"
CALENDAR_TABLE = "dim_date"
STAR_TABLES = (
    FACT_TABLE,
    *(dimension.table for dimension in DIMENSIONS),
    CALENDAR_TABLE,
)
# The calendar is a role-playing dimension. Its attributes refer to the order date by default.
DATE_KEYS = {"order_date": "order_date_key", "shipping_date": "shipping_date_key"}


def is_not_returned_or_cancelled() -> Column:
    """Check whether an order line was neither returned nor cancelled."""
    return ~col("is_return_or_cancellation")


@dataclass(frozen=True)
class Star:
    """A fact table with its dimensions and calendar. ``table`` loads tables lazily by name."""

    table: Callable[[str], DataFrame]
    calendar: Calendar = Calendar()
    # Cache of hot (skewed) values per surrogate key, shared with derived Star instances.
    hot: dict[str, list[int]] = field(default_factory=dict, compare=False)

    @classmethod
    def from_tables(
        cls, tables: Mapping[str, DataFrame], calendar: Calendar = Calendar()
    ) -> "Star":
        """Create a star from a mapping of table names to DataFrames."""
        return cls(tables.__getitem__, calendar)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Star":
        """Load a star from a folder of tables, using the default calendar if none is stored."""
        star = cls(cache(partial(read_table, spark, folder)))
        has_calendar = storage.exists(spark, table_path(folder, CALENDAR_TABLE))
        return star._with_stored_calendar() if has_calendar else star

    @classmethod
    def from_warehouse(cls, warehouse: Warehouse) -> "Star":
        """Load a star from a warehouse's gold layer. Partially written tables are rejected."""
        return cls(cache(warehouse.read))._with_stored_calendar()

    @property
    def fact(self) -> DataFrame:
        return self.table(FACT_TABLE)

    def with_fact(self, fact: DataFrame) -> "Star":
        """Return a copy with the fact table replaced and the same dimensions."""
        return replace(
            self, table=lambda name: fact if name == FACT_TABLE else self.table(name)
        )

    def kept(self) -> "Star":
        """Filter out returned and cancelled order lines."""
        return self.with_fact(self.fact.filter(is_not_returned_or_cancelled()))

    def ordered_between(self, first: date, last: date) -> "Star":
        """Filter to an inclusive order date range, pruning other months' partitions."""
        fact = self.fact.filter(
            col("order_date_key").between(python_date_key(first), python_date_key(last))
        )
        if MONTH_COLUMN in fact.columns:
            fact = fact.filter(
                col(MONTH_COLUMN).between(
                    python_date_key(first) // 100, python_date_key(last) // 100
                )
            )
        return self.with_fact(fact)

    def ordered_in(self, months: Collection[int]) -> "Star":
        """Filter to the given order months (YYYYMM), pruning other months' partitions."""
        date_key = col("order_date_key")
        month = (
            col(MONTH_COLUMN)
            if MONTH_COLUMN in self.fact.columns
            else month_key(date_key)
        )
        in_range = date_key.between(
            100 * min(months, default=0), 100 * max(months, default=0) + 99
        )
        return self.with_fact(self.fact.filter(month.isin(list(months)) & in_range))

    def ordered_around(self, day: date, days: int) -> "Star":
        """Filter to ``days`` days on each side of a cutoff. ``is_after`` flags ``day`` onwards."""
        first = day - timedelta(days)
        last = day + timedelta(days - 1)
        fact = self.ordered_between(first, last).fact
        valid_dates_df = fact.filter(
            Calendar(first.year, last.year).covers("order_date_key")
        )
        return self.with_fact(
            valid_dates_df.withColumn(
                "is_after", col("order_date_key") >= python_date_key(day)
            )
        )

    def lines(
        self, *attributes: str, matched: bool = False, date_role: str = "order_date"
    ) -> DataFrame:
        """Return fact rows with the requested dimension and calendar attributes.

        Only the required dimensions are joined. Rows with a null or unmatched key get null
        attributes, or are dropped if ``matched`` is set. Requesting a date or calendar attribute
        drops rows whose corresponding date key is not in the calendar.
        """
        date_columns = {}
        date_keys = set()
        dimension_attributes = []
        for name in attributes:
            if name in DATE_KEYS:
                date_keys.add(DATE_KEYS[name])
                date_columns[name] = key_to_date(DATE_KEYS[name])
            elif name in CALENDAR_ATTRIBUTES:
                date_keys.add(DATE_KEYS[date_role])
                date_columns[name] = CALENDAR_ATTRIBUTES[name](
                    col(DATE_KEYS[date_role])
                )
            elif name not in self.fact.columns:
                dimension_attributes.append(name)

        lines_df = self.fact
        for key in sorted(date_keys):
            lines_df = lines_df.filter(self.calendar.covers(key))
        return self.describe(
            lines_df, dimension_attributes, matched, spread_by="order_item_id"
        ).withColumns(date_columns)

    def describe(
        self,
        rows: DataFrame,
        attributes: Iterable[str],
        matched: bool = False,
        spread_by: str | None = None,
    ) -> DataFrame:
        """Join dimension attributes onto any DataFrame that has the surrogate keys."""
        missing = set(attributes)
        for dimension in DIMENSIONS:
            if columns := [name for name in dimension.attributes if name in missing]:
                how = "inner" if matched else "left"
                rows = self.join(rows, dimension, columns, how, spread_by)
                missing -= set(columns)
        if missing:
            raise ValueError(f"the star has no attribute {', '.join(sorted(missing))}")
        return rows

    def join(
        self,
        rows: DataFrame,
        dimension: Dimension,
        columns: Iterable[ColumnOrName],
        how: str = "left",
        spread_by: str | None = None,
    ) -> DataFrame:
        """Join columns from one dimension, with the same semantics as ``lookup_join``."""
        join_keys = [dimension.key]
        dimension_df = self.table(dimension.table).select(*join_keys, *columns)
        if not spread_by or is_broadcastable(dimension_df):
            return lookup_join(rows, dimension_df, join_keys, how)
        if dimension.key not in self.hot:
            large_dim_keys = {
                dim.key
                for dim in DIMENSIONS
                if not is_broadcastable(self.table(dim.table))
            }
            large_dim_keys = sorted(
                large_dim_keys.intersection(self.fact.columns).union(join_keys)
            )
            self.hot.update(
                zip(
                    large_dim_keys,
                    hot_keys(self.fact, *([key] for key in large_dim_keys)),
                )
            )
        return salted_join(
            rows, dimension_df, join_keys, how, spread_by, self.hot[dimension.key]
        )

    def under_natural_keys(
        self,
        dimensions: Collection[Dimension] = DIMENSIONS,
        details: Collection[str] = (),
    ) -> DataFrame:
        """Return the fact table with surrogate keys replaced by natural keys (null if unmatched).

        ``details`` lists additional attributes to include.
        """
        natural_keys = {
            dimension.key: dimension.natural_key for dimension in dimensions
        }
        columns = [
            name
            for column in FACT_SCHEMA
            for name in natural_keys.get(column, [column])
        ]
        return self.lines(*columns, *details).select(*columns, *details)

    def _with_stored_calendar(self) -> "Star":
        year_range = (
            self.table(CALENDAR_TABLE).agg(F.min("year"), F.max("year")).first()
        )
        return replace(self, calendar=Calendar(*year_range))
