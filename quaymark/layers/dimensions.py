"""The four dimensions derived from order lines, and their deduplication rules."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    xxhash64,
)

from quaymark.functions import alias_columns
from quaymark.operators.ranking import first_per_key
from quaymark.operators.reshape import explode_rows
from quaymark.sources.warehouse import TABLES


@dataclass(frozen=True)
class Dimension:
    """A dimension table.

    If lines sharing a natural key can have conflicting attributes, ``preference`` returns the sort
    order used to deduplicate them. The first line supplies the member's attributes.
    """

    entity: str
    natural_key: tuple[str, ...]
    preference: Callable[[], list[Column]] | None = None

    @property
    def table(self) -> str:
        return f"dim_{self.entity}"

    @property
    def key(self) -> str:
        return f"{self.entity}_key"

    @property
    def attributes(self) -> list[str]:
        return [column for column in TABLES[self.table].columns if column != self.key]

    def is_identified(self) -> Column:
        """Check that all natural key columns are non-null. Only such lines reference a member."""
        return reduce(and_, (isnotnull(name) for name in self.natural_key))

    def hashed_key(self) -> Column:
        """Hash the natural key to produce the surrogate key used in a full rebuild.

        The hash is deterministic and can be computed from lines without joining the dimension.
        It is collision-free for a single 64-bit id; the build asserts uniqueness regardless.
        """
        return xxhash64(
            *(part for name in self.natural_key for part in (isnull(name), name))
        )

    def members(self, lines_df: DataFrame) -> DataFrame:
        """Deduplicate cleaned lines to one row of attributes per natural key."""
        if self.preference is None:
            return lines_df.select(*self.attributes).distinct()
        return first_per_key(lines_df, self.natural_key, self.preference()).select(
            *self.attributes
        )

    def build(self, lines_df: DataFrame) -> DataFrame:
        """Build the dimension table from cleaned lines."""
        return self.members(lines_df).select(self.hashed_key().alias(self.key), "*")


def _latest_line_first() -> list[Column]:
    return [desc("order_date"), desc("order_item_id")]


def _cheapest_line_first() -> list[Column]:
    return [asc_nulls_last("product_price"), asc("order_item_id")]


CUSTOMER = Dimension("customer", ("customer_id",), _latest_line_first)
PRODUCT = Dimension("product", ("product_id",), _cheapest_line_first)
GEOGRAPHY = Dimension(
    "geography",
    ("order_city", "order_state", "order_country", "order_region", "market"),
)
SHIPPING_MODE = Dimension("shipping_mode", ("shipping_mode",))
# The customer dimension comes last because it keeps growing, so its join may need a shuffle.
DIMENSIONS = (GEOGRAPHY, SHIPPING_MODE, PRODUCT, CUSTOMER)


def find_attribute_conflicts(lines_df: DataFrame) -> DataFrame:
    """Find customers and products with conflicting attributes across lines, in a single pass."""
    projections = (
        {
            "entity": lit(dimension.entity),
            "natural_id": dimension.natural_key[0],
            "version": to_json(struct(*dimension.attributes)),
        }
        for dimension in (CUSTOMER, PRODUCT)
    )
    return (
        explode_rows(lines_df, projections)
        .filter(isnotnull("natural_id"))
        .groupBy("entity", "natural_id")
        .agg(
            *alias_columns(
                version_count=count_distinct("version"), line_count=count("*")
            )
        )
        .filter(col("version_count") > 1)
    )
