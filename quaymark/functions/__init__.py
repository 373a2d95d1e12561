"""Column expressions for parsing, labels, dates and arithmetic. All of them run in the JVM."""

from collections.abc import Callable
from functools import cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import array, col, transform

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Turn ``name=column`` pairs into aliased columns for ``select``, ``groupBy`` or ``agg``."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` uses it, even inside a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def built_once(func: Callable) -> Callable:
    """Cache the column expressions a function builds for the lifetime of the SparkContext.

    Every step of building a column is a call into the JVM, which adds up for expressions that a
    streaming job needs in every micro-batch.
    """

    @cache
    def build_cached(sc: SparkContext, *args):
        return func(*args)

    @wraps(func)
    def wrapper(*args):
        return build_cached(SparkContext.getOrCreate(), *args)

    return wrapper
