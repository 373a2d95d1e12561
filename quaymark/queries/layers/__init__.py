"""Build the warehouse end to end or layer by layer."""

from pyspark.sql import DataFrame, SparkSession

from quaymark.layers import dimensions, gold, silver
from quaymark.layers.dimensions import (
    CUSTOMER,
    GEOGRAPHY,
    PRODUCT,
    SHIPPING_MODE,
    Dimension,
)
from quaymark.layers.star import Star
from quaymark.operators.reshape import union_by_name
from quaymark.plans import deliveries, rebuild, stages
from quaymark.plans.publish import TRIAL_DATABASE
from quaymark.quality import cleaning, integrity
from quaymark.reports.views import OTIF
from quaymark.session import run_concurrently
from quaymark.sources import export_archive, schemas
from quaymark.sources.warehouse import Warehouse, read_table

DELIVERIES = 3
MEMBER_DETAILS = ("customer_segment", "customer_city", "product_name", "product_price")


def warehouse_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every layer from the archived exports and return each table's row count.

    This runs the full pipeline from CSV files to published views and stops at the first failed check.
    """
    warehouse = Warehouse.fresh(spark, "rebuild")
    source = _restore_exports(warehouse, data_dir)
    return rebuild.rebuild_warehouse(
        spark, source, warehouse.root, database=TRIAL_DATABASE
    )


def warehouse_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a rebuild before the fact table is written, resume it, and return the monthly OTIF view.

    The resumed run skips completed stages and gives the same results as an uninterrupted rebuild.
    """
    warehouse = Warehouse.fresh(spark, "resume")
    source = _restore_exports(warehouse, data_dir)
    rebuild.run_stages(warehouse, source, until="dimensions")
    rebuild.rebuild_warehouse(
        spark, source, warehouse.root, resume=True, database=TRIAL_DATABASE
    )
    return OTIF.over(Star.from_warehouse(warehouse))


def warehouse_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived exports incrementally in three batches and return the fact table.

    One batch is replayed to exercise idempotency. The fact rows and their dimension attributes
    match those of a full rebuild.
    """
    warehouse = Warehouse.fresh(spark, "deliveries")
    archive = read_table(spark, data_dir, "export_records")
    landing_dir = warehouse.folder("landing")
    first_batch, second_batch, third_batch = export_archive.restore_batches(
        archive, landing_dir, DELIVERIES
    )
    rebuild.rebuild_warehouse(
        spark, first_batch, warehouse.root, database=TRIAL_DATABASE
    )
    for source in (second_batch, third_batch, second_batch):
        deliveries.ingest_new_files(warehouse, source)
    return Star.from_warehouse(warehouse).under_natural_keys(details=MEMBER_DETAILS)


def export_record_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each archived record's load outcome and the record kept for its order line.

    This traces a suspect fact row back to its source file and record position.
    """
    archive = read_table(spark, data_dir, "export_records")
    return stages.build_record_lineage(Warehouse.fresh(spark, "lineage"), archive)


def bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived exports as CSV files and load them into bronze as string columns.

    Values are not cast or trimmed, so none can fail the load and all stay traceable to the source.
    """
    warehouse = Warehouse.fresh(spark, "bronze")
    records = export_archive.get_archived_records(
        read_table(spark, data_dir, "export_records")
    )
    source, expected_count = run_concurrently(
        spark, lambda: _restore_exports(warehouse, data_dir), records.count
    )
    stages.load_bronze(warehouse, source, expected_count)
    return warehouse.read("orders_raw")


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver layer and return the clean order lines.

    Lines are deduplicated, typed and flagged. Every excluded bronze row is accounted for.
    """
    warehouse = Warehouse.fresh(spark, "silver")
    stages.build_silver(warehouse, read_table(spark, data_dir, "orders_raw"))
    return warehouse.read("orders_clean")


def silver_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw order lines, keeping the latest version of each.

    Exports contain duplicates and corrections that would otherwise inflate every total.
    """
    return silver.get_latest_versions(read_table(spark, data_dir, "orders_raw"))


def silver_typed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the id, date and numeric columns of every bronze row.

    Unparseable values become null, so one bad value never fails a load.
    """
    return silver.parse_typed_columns(read_table(spark, data_dir, "orders_raw"))


def silver_standard_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mapping from raw labels to standardised labels.

    Variants that differ only in case or surrounding spaces would otherwise form separate groups.
    """
    return cleaning.get_label_mappings(read_table(spark, data_dir, "orders_raw"))


def silver_remaining_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines for each delivery status and shipping mode that remains after cleaning.

    A rare value is either a variant that standardisation missed or a new value from the source.
    """
    return cleaning.list_clean_labels(_clean_lines(spark, data_dir, sift=True))


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows excluded from silver and return them with their rejection reasons.

    The invalid raw values are included so that they can be corrected at the source.
    """
    warehouse = Warehouse.fresh(spark, "quarantine")
    raw = read_table(spark, data_dir, "orders_raw")
    undated_rows = silver.get_undated_versions(
        silver.get_latest_versions(raw, sift=True)
    )
    quarantine_dfs = run_concurrently(
        spark,
        lambda: warehouse.store("orders_excluded_no_dates", undated_rows),
        lambda: warehouse.store(
            "orders_excluded_no_id", silver.get_rows_without_id(raw)
        ),
    )
    typed_columns = (
        "order_item_id",
        "order_id",
        "order_date",
        "shipping_date",
        "net_sales",
    )
    return union_by_name(*quarantine_dfs).select(
        *schemas.VIOLATION_SCHEMA, *typed_columns
    )


def silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts between bronze and silver.

    Every bronze row is counted as missing an id, superseded, missing a date or clean.
    """
    return cleaning.reconcile_row_counts(read_table(spark, data_dir, "orders_raw"))


def silver_revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly net sales between bronze and silver.

    This explains why the warehouse reports less revenue than the raw export total.
    """
    return cleaning.reconcile_revenue(read_table(spark, data_dir, "orders_raw"))


def dim_date_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date dimension that covers every order and shipping date.

    It spans full years because running totals and yearly comparisons need contiguous dates.
    """
    return gold.build_covering_calendar(_clean_lines(spark, data_dir)).days(spark)


def dim_customer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from each customer's latest order line.

    Location and segment can change, and multiple rows per customer would cause join fan-out.
    """
    return _checked_dimension(_clean_lines(spark, data_dir), CUSTOMER)


def customer_history_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 customer history with each version's validity period and sales.

    The dimension holds only current values; this attributes past sales to the segment at the time.
    """
    warehouse = Warehouse.fresh(spark, "history")
    return stages.build_customer_history(warehouse, _clean_lines(spark, data_dir))


def dim_product_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from each product's lowest-priced order line.

    Prices and names change over time, so one version is selected to represent the product.
    """
    return _checked_dimension(_clean_lines(spark, data_dir, sift=True), PRODUCT)


def dim_geography_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the geography dimension with one row per destination.

    City names repeat across states, so the natural key includes all five location columns.
    """
    return GEOGRAPHY.build(_clean_lines(spark, data_dir, sift=True))


def dim_shipping_mode_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the shipping mode dimension with one row per standardised mode.

    There is no allowlist, so new modes appear in reports automatically.
    """
    return SHIPPING_MODE.build(_clean_lines(spark, data_dir, sift=True))


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers and products with conflicting attributes across their order lines.

    The dimension keeps only one version of each, which may not match all of those lines.
    """
    return dimensions.find_attribute_conflicts(_clean_lines(spark, data_dir, sift=True))


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and validate the star schema, and return the fact table with natural keys.

    Joining back to the stored dimensions confirms that each row's surrogate keys resolve.
    """
    return Star.from_warehouse(_built_gold(spark, data_dir)).under_natural_keys()


def gold_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and return its row count parity, revenue parity and null key counts.

    Null keys matter because those rows stay in the fact table but are excluded from the KPI views.
    """
    return _built_gold(spark, data_dir).read("validation").drop("undated_rows")


def _restore_exports(warehouse: Warehouse, data_dir: str) -> str:
    landing_dir = warehouse.folder("landing")
    export_archive.restore_files(
        read_table(warehouse.spark, data_dir, "export_records"), landing_dir
    )
    return landing_dir


def _clean_lines(spark: SparkSession, data_dir: str, sift: bool = False) -> DataFrame:
    return silver.build_clean_lines(read_table(spark, data_dir, "orders_raw"), sift)


def _checked_dimension(lines: DataFrame, dimension: Dimension) -> DataFrame:
    warehouse = Warehouse.fresh(lines.sparkSession, dimension.table)
    dimension_df = stages.build_dimension(warehouse, lines, dimension)
    integrity.require_unique(dimension_df, dimension.key, *dimension.natural_key)
    return dimension_df


def _built_gold(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.fresh(spark, "gold")
    stages.build_gold(
        warehouse, warehouse.store("orders_clean", _clean_lines(spark, data_dir))
    )
    return warehouse
