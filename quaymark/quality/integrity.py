"""Key constraint and parity checks for the star schema, since Parquet does not enforce them."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    isnotnull,
    isnull,
    lead,
    lit,
    when,
    zeroifnull,
)

from quaymark.errors import DataCheckError
from quaymark.functions import alias_columns
from quaymark.functions.dates import date_key
from quaymark.layers.dimensions import DIMENSIONS
from quaymark.layers.star import CALENDAR_TABLE, DATE_KEYS, FACT_TABLE, Star
from quaymark.operators.reshape import (
    unpivot_columns,
    explode_rows,
    combine_summaries,
    union_by_name,
    value_counts,
)
from quaymark.sources.warehouse import TABLES


class Constraint(NamedTuple):
    """A constraint on one column of the star schema."""

    table_name: str
    column_name: str
    rule_name: str

    def finding(self, violations: Column) -> dict[str, Column]:
        """Build this constraint's result row from an aggregate that counts its violations."""
        labels = {name: lit(value) for name, value in self._asdict().items()}
        return {**labels, "violations": zeroifnull(violations)}


UNIQUE_KEYS = (
    Constraint(FACT_TABLE, "order_item_id", "primary_key"),
    *(
        Constraint(dimension.table, dimension.key, "primary_key")
        for dimension in DIMENSIONS
    ),
    *(
        Constraint(dimension.table, dimension.natural_key[0], "unique")
        for dimension in DIMENSIONS
        if len(dimension.natural_key) == 1
    ),
)
DIMENSION_KEYS = ("customer_key", "product_key", "geography_key", "shipping_mode_key")


def count_constraint_violations(star: Star) -> DataFrame:
    """Return the violation count for each primary key, unique, foreign key and null key check."""
    return union_by_name(
        _repeats(star), _count_orphan_keys(star), _count_row_level_violations(star)
    )


def require_valid_keys(star: Star) -> None:
    """Raise on primary, unique or foreign key violations. Null foreign keys are allowed."""
    failures = [
        f"{row.table_name}.{row.column_name} ({row.rule_name}: {row.violations})"
        for row in union_by_name(_repeats(star), _count_orphan_keys(star)).collect()
        if row.violations
    ]
    if failures:
        raise DataCheckError(f"the star breaks its constraints: {', '.join(failures)}")


def require_complete_calendar(star: Star) -> None:
    """Raise unless the stored calendar has one correctly keyed row for each day of its years."""
    valid_key = when(col("date_key") == date_key("full_date"), col("date_key"))
    row_count, day_count = (
        star.table(CALENDAR_TABLE).agg(count("*"), count_distinct(valid_key)).first()
    )
    expected = star.calendar.length
    if not row_count == day_count == expected:
        raise DataCheckError(
            f"the calendar has {day_count} of {expected} days in {row_count} rows"
        )


def require_unique(df: DataFrame, *columns: str) -> None:
    """Raise if any of the columns contains duplicate values. The columns must share a data type."""
    counts = value_counts(unpivot_columns(df, columns, "value"))
    if duplicate := counts.filter(counts.row_count > 1).first():
        raise DataCheckError(f"{duplicate.column_name} {duplicate.value} is not unique")


def require_contiguous_history(versions: DataFrame, key: str) -> None:
    """Raise unless each version ends the day before the next starts and only the last is current."""
    next_start = lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from"))
    is_contiguous = equal_null("valid_to", next_start - 1) & (
        col("is_current") == next_start.isNull()
    )
    is_reversed = (col("valid_to") < col("valid_from")).eqNullSafe(True)
    if (
        invalid_row := versions.withColumn("fits", is_contiguous & ~is_reversed)
        .filter("NOT fits")
        .first()
    ):
        raise DataCheckError(
            f"the versions of {key} {invalid_row[key]} overlap or leave a gap"
        )


def compute_parity(lines: DataFrame, star: Star) -> DataFrame:
    """Summarise silver and fact totals, null keys and missing or out-of-range dates in one row."""
    row_count = count("*")
    total_sales = F.sum("net_sales")
    missing_counts = {
        f"null_{key}s": count_if(isnull(key))
        for key in (*DIMENSION_KEYS, "order_date_key")
    }
    has_order_date, has_shipping_date = (
        star.calendar.covers(key) for key in DATE_KEYS.values()
    )
    missing_counts["undated_rows"] = row_count - count_if(
        has_order_date & has_shipping_date
    )
    return combine_summaries(
        lines.agg(*alias_columns(silver_rows=row_count, silver_net_sales=total_sales)),
        star.fact.agg(
            *alias_columns(
                fact_rows=row_count, fact_net_sales=total_sales, **missing_counts
            )
        ),
    ).select(
        "silver_rows",
        "fact_rows",
        "silver_net_sales",
        "fact_net_sales",
        *missing_counts,
    )


def require_parity(metrics: Row) -> None:
    """Raise unless a ``compute_parity`` row has matching counts and revenue and no undated rows."""
    counts_match = metrics.silver_rows == metrics.fact_rows
    revenue_matches = metrics.silver_net_sales == metrics.fact_net_sales
    if not (counts_match and revenue_matches):
        raise DataCheckError(f"the fact does not match silver: {metrics.asDict()}")
    if metrics.undated_rows:
        raise DataCheckError(
            f"{metrics.undated_rows} fact lines have a date outside the calendar"
        )


def _repeats(star: Star) -> DataFrame:
    """Count violations of all primary key and unique constraints in a single shuffle."""
    is_null = isnull("bigint") & isnull("string")
    row_count = col("row_count")
    key_dfs, findings = [], []
    for rule_id, constraint in enumerate(UNIQUE_KEYS):
        sql_type = TABLES[constraint.table_name].columns[constraint.column_name]
        value = col(constraint.column_name).alias(sql_type)
        key_dfs.append(
            star.table(constraint.table_name).select(lit(rule_id).alias("rule"), value)
        )
        null_violations = row_count if constraint.rule_name == "primary_key" else 0
        violations = when(is_null, null_violations).otherwise(row_count - 1)
        findings.append(constraint.finding(_sum_for_rule(rule_id, violations)))
    return explode_rows(value_counts(union_by_name(*key_dfs)), findings)


def _count_orphan_keys(star: Star) -> DataFrame:
    """Count fact rows with orphan foreign keys, aggregating by key instead of joining each row."""
    references, dimension_dfs, findings = [], [], []
    for rule_id, dimension in enumerate(DIMENSIONS):
        key_columns = {"rule": lit(rule_id), "key": dimension.key}
        references.append({**key_columns, "is_member": lit(False)})
        dimension_dfs.append(
            star.table(dimension.table).select(
                *alias_columns(**key_columns, is_member=lit(True))
            )
        )
        foreign_key = Constraint(FACT_TABLE, dimension.key, "foreign_key")
        findings.append(foreign_key.finding(_sum_for_rule(rule_id, col("uses"))))
    orphan_keys = (
        union_by_name(explode_rows(star.fact, references), *dimension_dfs)
        .groupBy("rule", "key")
        .agg(*alias_columns(uses=count("*"), is_known=bool_or("is_member")))
        .filter(isnotnull("key") & ~col("is_known"))
    )
    return explode_rows(orphan_keys, findings)


def _count_row_level_violations(star: Star) -> DataFrame:
    """Count null keys and dates outside the calendar. Neither check requires a join."""
    date_keys = DATE_KEYS.values()
    rules = {(key, "null_key"): isnull(key) for key in (*DIMENSION_KEYS, *date_keys)}
    rules |= {(key, "foreign_key"): ~star.calendar.covers(key) for key in date_keys}
    findings = (
        Constraint(FACT_TABLE, *rule).finding(count_if(is_violation))
        for rule, is_violation in rules.items()
    )
    return explode_rows(star.fact, findings)


def _sum_for_rule(rule_id: int, violations: Column) -> Column:
    return F.sum(when(col("rule") == rule_id, violations))
