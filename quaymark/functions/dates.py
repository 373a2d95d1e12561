"""Date keys (YYYYMMDD) and the date dimension they reference."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    dayofmonth,
    explode,
    lit,
    make_date,
    month,
    sequence,
    try_make_timestamp_ntz,
    weekday,
    weekofyear,
    year,
)

from quaymark.functions import ColumnOrName, as_column, alias_columns


def date_key(date_col: ColumnOrName) -> Column:
    """Convert a date column to a YYYYMMDD key."""
    return year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)


def python_date_key(value: date) -> int:
    """Convert a Python date to a YYYYMMDD key."""
    return value.year * 10_000 + value.month * 100 + value.day


def month_key(key: ColumnOrName) -> Column:
    """Convert a date key to a YYYYMM month key."""
    return (as_column(key) / 100).cast("int")


def year_of(key: ColumnOrName) -> Column:
    """Extract the year from a date key."""
    return (as_column(key) / 10_000).cast("int")


def month_of(key: ColumnOrName) -> Column:
    """Extract the month number (1 to 12) from a date key."""
    return month_key(key) % 100


def key_to_date(key: ColumnOrName) -> Column:
    """Convert a date key to a date; return null for an invalid key such as 20170231."""
    day, zero = as_column(key) % 100, lit(0)
    return try_make_timestamp_ntz(
        year_of(key), month_of(key), day, zero, zero, zero
    ).cast("date")


# Every date dimension column can be derived from the key, so reports can skip the join.
CALENDAR_ATTRIBUTES: dict[str, Callable[[Column], Column]] = {
    "date_key": lambda key: key,
    "full_date": key_to_date,
    "day_of_week": lambda key: weekday(key_to_date(key)) + 1,
    "day_name": lambda key: date_format(key_to_date(key), "EEEE"),
    "day_of_month": lambda key: key % 100,
    "week_of_year": lambda key: weekofyear(key_to_date(key)),
    "month_num": month_of,
    "month_name": lambda key: date_format(key_to_date(key), "MMMM"),
    "quarter": lambda key: ((month_of(key) + 2) / 3).cast("int"),
    "year": year_of,
    "is_weekend": lambda key: weekday(key_to_date(key)) >= 5,
}


@dataclass(frozen=True)
class Calendar:
    """A contiguous range of full years. Defaults to a new warehouse's initial date range."""

    first_year: int = 2015
    last_year: int = 2018

    @property
    def years(self) -> range:
        return range(self.first_year, self.last_year + 1)

    @property
    def first_day(self) -> date:
        return date(self.first_year, 1, 1)

    @property
    def last_day(self) -> date:
        return date(self.last_year, 12, 31)

    @property
    def length(self) -> int:
        """The number of days."""
        return (self.last_day - self.first_day).days + 1

    def widened(self, *dates: date | None) -> "Calendar":
        """Return the smallest calendar that covers both this one and the given dates."""
        years = [self.first_year, self.last_year, *(day.year for day in dates if day)]
        return Calendar(min(years), max(years))

    def covers(self, key: ColumnOrName) -> Column:
        """Check that a key is a valid date in range. The range filter is pushed down to Parquet."""
        key = as_column(key)
        is_valid_every_year = (key % 10_000).between(101, 1228) & (key % 100).between(
            1, 28
        )
        in_range = key.between(
            python_date_key(self.first_day), python_date_key(self.last_day)
        )
        return in_range & (is_valid_every_year | key_to_date(key).isNotNull())

    def days(self, spark: SparkSession) -> DataFrame:
        """Build the date dimension, with one row per day."""
        offsets_df = spark.range(self.length, numPartitions=1)
        start_date = make_date(lit(self.first_year), lit(1), lit(1))
        date_col = date_add(start_date, col("id").cast("int"))
        attributes = {
            name: derive(col("key")) for name, derive in CALENDAR_ATTRIBUTES.items()
        }
        return offsets_df.select(date_key(date_col).alias("key")).select(
            *alias_columns(**attributes)
        )

    def months(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``year`` and ``month_num``."""
        return self.in_every_month(spark.range(1, numPartitions=1).select())

    def in_every_year(self, df: DataFrame) -> DataFrame:
        """Repeat each row for every ``year``, so that reports include years with no data."""
        years = sequence(lit(self.first_year), lit(self.last_year))
        return df.withColumn("year", explode(years))

    def in_every_month(self, df: DataFrame) -> DataFrame:
        """Repeat each row for every ``year`` and ``month_num``."""
        months = sequence(lit(1), lit(12))
        return self.in_every_year(df).withColumn("month_num", explode(months))
