"""Dashboard query parameters: grouping columns, slicer filters and the calendar's date role."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from quaymark.functions.dates import Calendar
from quaymark.layers.star import DATE_KEYS, Star
from quaymark.measures.totals import aggregate_measures

RETURN_FLAG = "is_return_or_cancellation"
LATE_FLAG = "is_late_delivery"


@dataclass(frozen=True)
class Selection:
    """The grouping, filters and date role used to evaluate measures.

    ``by`` and the keys of ``filters`` are fact, dimension or calendar column names. Each filter
    lists the values to keep, which may include ``None``.
    """

    by: tuple[str, ...] = ()
    filters: Mapping[str, Collection] = field(default_factory=dict)
    date_role: str = "order_date"

    def __post_init__(self) -> None:
        if self.date_role not in DATE_KEYS:
            raise ValueError(f"date_role must be one of {', '.join(DATE_KEYS)}")
        for name, values in self.filters.items():
            if isinstance(values, str) or not isinstance(values, Collection):
                raise ValueError(f"the filter on {name} must be a list of values")

    @property
    def attributes(self) -> list[str]:
        return list(dict.fromkeys([*self.by, *self.filters]))

    def only(self, attributes: Collection[str]) -> "Selection":
        """Return a copy with the grouping and filters restricted to the given attributes."""
        return replace(
            self,
            by=tuple(name for name in self.by if name in attributes),
            filters={
                name: values
                for name, values in self.filters.items()
                if name in attributes
            },
        )

    def without(self, *attributes: str) -> "Selection":
        """Return a copy with the given attributes removed from the grouping and filters."""
        return self.only(set(self.attributes) - set(attributes))

    def across(self, attribute: str) -> "Selection":
        """Return a copy that also groups by ``attribute`` and drops any filter on it."""
        base_selection = self.without(attribute)
        return replace(base_selection, by=(*base_selection.by, attribute))

    def allows(self, attribute: str, column: Column) -> Column:
        """Return a predicate testing ``column`` against the attribute's filter, true if it has none."""
        if attribute not in self.filters:
            return lit(True)
        is_allowed = column.isin(
            [value for value in self.filters[attribute] if value is not None]
        )
        return (
            is_allowed | column.isNull()
            if None in self.filters[attribute]
            else is_allowed
        )

    def filter(self, df: DataFrame) -> DataFrame:
        """Return the rows that match all filters."""
        for name in self.filters:
            df = df.filter(self.allows(name, col(name)))
        return df

    def on_calendar(self) -> "Selection":
        """Return a copy with the date role's column mapped to the calendar's ``full_date``."""
        role, filters = self.date_role, dict(self.filters)
        if role in filters:
            role_dates = filters.pop(role)
            allowed_dates = set(map(str, filters.get("full_date", role_dates)))
            filters["full_date"] = [
                day for day in role_dates if str(day) in allowed_dates
            ]
        group_keys = dict.fromkeys(
            "full_date" if name == role else name for name in self.by
        )
        return replace(self, by=tuple(group_keys), filters=filters)

    def months(self, calendar: Calendar) -> list[int] | None:
        """Return the order months (YYYYMM) that match the year, quarter and month filters.

        Return ``None`` if the filters cannot be used for partition pruning.
        """
        date_filters = self.only(("year", "quarter", "month_num")).filters
        all_integers = all(
            isinstance(value, int)
            for values in date_filters.values()
            for value in values
        )
        if not (date_filters and all_integers and self.date_role == "order_date"):
            return None
        return [
            year * 100 + month
            for year in date_filters.get("year", calendar.years)
            for month in date_filters.get("month_num", range(1, 13))
            if (month + 2) // 3 in date_filters.get("quarter", range(1, 5))
        ]

    def lines(self, star: Star, matched: bool = False) -> DataFrame:
        """Return the filtered fact rows, pruning order-month partitions where possible."""
        if (months := self.months(star.calendar)) is not None:
            star = star.ordered_in(months)
        return self.filter(
            star.lines(*self.attributes, matched=matched, date_role=self.date_role)
        )

    def totals(self, star: Star, *measures: str, **extra_aggs: Column) -> DataFrame:
        """Compute ``totals`` measures and any extra aggregates, with one row per non-empty group."""
        return aggregate_measures(self.lines(star), self.by, *measures, **extra_aggs)
