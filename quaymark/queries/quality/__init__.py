"""Data quality queries for the raw exports and the stored star schema."""

from pyspark.sql import DataFrame, SparkSession

from quaymark.layers.star import Star
from quaymark.plans import stages
from quaymark.quality import audits, estimates, exclusions, integrity
from quaymark.sources.warehouse import Warehouse, read_table, table_path


def profile_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 23 standard profiling checks on bronze and write the results to a log table.

    The stored log also records when each check ran and how a finding affects downstream layers.
    """
    warehouse = Warehouse.fresh(spark, "profile")
    stages.log_profile(warehouse, read_table(spark, data_dir, "orders_raw"))
    return warehouse.read("data_profiling_log").drop("checked_on", "notes")


def bronze_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loaded, rejected and blank records per export file.

    Identifies which export to request again when rows are missing.
    """
    return audits.reconcile_export_counts(read_table(spark, data_dir, "export_records"))


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and blank values in each bronze column.

    Fields bind by position, so the stored schema is first validated against the declared schema.
    """
    return audits.profile_completeness(
        spark.read.parquet(table_path(data_dir, "orders_raw"))
    )


def duplicate_line_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order line IDs in bronze.

    The line ID is the intended primary key of the fact table, so it must be unique.
    """
    return audits.find_duplicate_keys(
        read_table(spark, data_dir, "orders_raw"), ["order_item_id"]
    )


def duplicate_business_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate business keys (line, order, customer, date and amount) in bronze.

    These indicate the same sale exported twice rather than a correction.
    """
    return audits.find_duplicate_keys(
        read_table(spark, data_dir, "orders_raw"), audits.BUSINESS_KEY
    )


def largest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten orders with the most lines.

    Confirms that the grain is one row per order line, which order counts must account for.
    """
    return audits.largest_orders(read_table(spark, data_dir, "orders_raw"))


def malformed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed date and numeric strings with their frequencies.

    These values become null in silver, so frequent ones are worth fixing at the source.
    """
    return audits.find_malformed_values(read_table(spark, data_dir, "orders_raw"))


def numeric_range_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the ranges of sales, quantity and price, plus the mean and exact median of sales.

    A mean far from the median, or an impossible minimum or maximum, indicates outliers.
    """
    return audits.profile_numeric_ranges(read_table(spark, data_dir, "orders_raw"))


def categorical_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values of the main categorical columns.

    Shows how many variants need standardising and whether a region maps to multiple markets.
    """
    return audits.count_categorical_values(read_table(spark, data_dir, "orders_raw"))


def shipped_before_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bronze rows whose shipping date precedes their order date.

    One of the dates must be wrong, but both parse successfully and are therefore loaded.
    """
    return audits.shipped_before_ordered(read_table(spark, data_dir, "orders_raw"))


def risk_label_vs_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the source's late-risk label with the outcome derived from shipping days.

    No KPI uses this label because some late rows are labelled 0.
    """
    return audits.compare_risk_label_to_outcome(
        read_table(spark, data_dir, "orders_raw")
    )


def delivery_status_vs_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the three lateness indicators: delivery status, risk label and shipping days.

    When only two indicators agree, the third is suspect.
    """
    return audits.compare_lateness_indicators(read_table(spark, data_dir, "orders_raw"))


def sales_formula_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which pricing formula matches the reported amounts.

    Determines whether ``sales`` is before or after discount, and therefore how to define revenue.
    """
    return audits.audit_sales_formulas(read_table(spark, data_dir, "orders_raw"))


def unexplained_line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bronze rows whose net amount differs from price times quantity minus discount.

    Amounts are loaded as reported, so accounting should raise these mismatches with the source.
    """
    return audits.find_mismatched_totals(read_table(spark, data_dir, "orders_raw"))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each bronze column.

    Distinguishes keys, categoricals and constants in one scan; exact counts would need 53 shuffles.
    """
    return estimates.estimate_column_cardinality(
        read_table(spark, data_dir, "orders_raw")
    )


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, quartiles and tail quantiles of sales, quantity and price.

    Shows the magnitude of outliers without sorting the table.
    """
    return estimates.estimate_quantiles(read_table(spark, data_dir, "orders_raw"))


def view_exclusion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the lines and sales excluded from each published view, by reason.

    Explains why totals differ between views, or between a view and the fact table.
    """
    return exclusions.summarise_view_exclusions(Star.from_folder(spark, data_dir))


def star_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count primary, unique and foreign key violations in the stored star schema.

    Files do not enforce constraints, and violations make joins silently drop or duplicate rows.
    """
    return integrity.count_constraint_violations(Star.from_folder(spark, data_dir))
