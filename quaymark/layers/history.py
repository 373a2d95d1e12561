"""SCD Type 2 customer history, attributing sales to the segment and address valid at the time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    equal_null,
    isnull,
    lag,
    lead,
    max_by,
    struct,
)

from quaymark.functions import alias_columns
from quaymark.functions.arithmetic import MONEY_TOTAL_TYPE
from quaymark.layers.dimensions import CUSTOMER


def customer_versions(lines_df: DataFrame) -> DataFrame:
    """Build one row per customer and period of unchanged attributes from cleaned lines.

    Each day's attributes come from the line with the highest id. Lines are first aggregated by
    day, so a customer's window partition has at most one row per day regardless of line count.
    """
    attributes = struct(
        *(name for name in CUSTOMER.attributes if name != "customer_id")
    )
    daily_df = (
        lines_df.filter(CUSTOMER.is_identified())
        .groupBy("customer_id", "order_date")
        .agg(
            max_by(attributes, "order_item_id").alias("state"),
            *alias_columns(items=count("*"), sales=F.sum("net_sales")),
        )
    )
    date_window = Window.partitionBy("customer_id").orderBy("order_date")
    version_window = Window.partitionBy("customer_id").orderBy("version_no")
    return (
        daily_df.withColumn(
            "is_new", ~equal_null("state", lag("state").over(date_window))
        )
        .withColumn("version_no", count_if("is_new").over(date_window).cast("int"))
        .groupBy("customer_id", "version_no", "state")
        .agg(
            *alias_columns(
                valid_from=F.min("order_date"),
                items=F.sum("items"),
                sales=F.sum("sales"),
            )
        )
        .withColumn("valid_to", lead("valid_from").over(version_window) - 1)
        .select(
            "customer_id",
            "version_no",
            "valid_from",
            "valid_to",
            isnull("valid_to").alias("is_current"),
            "state.*",
            *alias_columns(
                total_order_items="items",
                total_sales=col("sales").cast(MONEY_TOTAL_TYPE),
            ),
        )
    )
