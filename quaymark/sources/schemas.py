"""Explicit schemas for every table. Schemas are never inferred from data."""

from collections.abc import Mapping

Columns = Mapping[str, str]

# The export's columns, in CSV field order.
RAW_COLUMNS = tuple("""
    payment_type days_for_shipping_real days_for_shipment_scheduled benefit_per_order
    sales_per_customer delivery_status late_delivery_risk category_id category_name customer_city
    customer_country customer_email customer_fname customer_id customer_lname customer_password
    customer_segment customer_state customer_street customer_zipcode department_id department_name
    latitude longitude market order_city order_country order_customer_id order_date order_id
    order_item_cardprod_id order_item_discount order_item_discount_rate order_item_id
    order_item_product_price order_item_profit_ratio order_item_quantity sales order_item_total
    order_profit_per_order order_region order_state order_status order_zipcode product_card_id
    product_category_id product_description product_image product_name product_price
    product_status shipping_date shipping_mode
    """.split())
MONEY = "decimal(12,2)"
RATE = "decimal(5,4)"


def columns_of_type(sql_type: str, *names: str) -> dict[str, str]:
    """Map each column name to ``sql_type``."""
    return dict.fromkeys(names, sql_type)


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())


RAW_SCHEMA = columns_of_type("string", *RAW_COLUMNS)
FEED_SCHEMA = {"feed_id": "bigint", "sent_at": "timestamp", **RAW_SCHEMA}
ARCHIVE_SCHEMA = {
    "record_id": "bigint",
    "file_name": "string",
    "record_no": "bigint",
    "record_bytes": "binary",
}
REJECTED_SCHEMA = columns_of_type("string", "file_name", "record")
PROFILE_LOG_SCHEMA = {
    **columns_of_type("string", "check_name", "check_category"),
    "issue_count": "bigint",
    "notes": "string",
    "checked_on": "timestamp",
}
CLEAN_SCHEMA = {
    **columns_of_type(
        "bigint", "order_item_id", "order_id", "customer_id", "product_id"
    ),
    **columns_of_type("bigint", "category_id", "department_id"),
    **columns_of_type("date", "order_date", "shipping_date"),
    **columns_of_type(MONEY, "gross_sales", "discount_amount", "net_sales"),
    "order_quantity": "int",
    "product_price": MONEY,
    "discount_rate": RATE,
    "profit_per_order": MONEY,
    **columns_of_type(
        "int",
        "days_shipping_actual",
        "days_shipping_scheduled",
        "late_delivery_risk_flag",
    ),
    **columns_of_type(
        "string", "delivery_status", "shipping_mode", "order_status", "customer_segment"
    ),
    **columns_of_type("string", "product_name", "category_name", "department_name"),
    **columns_of_type(
        "string", "market", "order_region", "order_country", "order_state", "order_city"
    ),
    **columns_of_type("string", "customer_fname", "customer_lname"),
    **columns_of_type("string", "customer_city", "customer_state", "customer_country"),
    "is_return_or_cancellation": "boolean",
    "shipping_delay_days": "int",
    "is_late_delivery": "boolean",
}
CLEAN_FEED_SCHEMA = {**CLEAN_SCHEMA, "feed_id": "bigint"}
VIOLATION_SCHEMA = columns_of_type(
    "string", "reason", "raw_order_item_id", "raw_order_date", "raw_shipping_date"
)
FACT_SCHEMA = {
    **columns_of_type("bigint", "order_item_id", "order_id"),
    **columns_of_type(
        "bigint", "customer_key", "product_key", "geography_key", "shipping_mode_key"
    ),
    **columns_of_type("int", "order_date_key", "shipping_date_key"),
    **columns_of_type(MONEY, "gross_sales", "discount_amount", "net_sales"),
    "order_quantity": "int",
    "discount_rate": RATE,
    "profit_per_order": MONEY,
    **columns_of_type(
        "int", "days_shipping_actual", "days_shipping_scheduled", "shipping_delay_days"
    ),
    **columns_of_type("boolean", "is_late_delivery", "is_return_or_cancellation"),
    **columns_of_type("string", "delivery_status", "order_status"),
}
DIM_CUSTOMER_SCHEMA = {
    **columns_of_type("bigint", "customer_key", "customer_id"),
    **columns_of_type("string", "customer_fname", "customer_lname", "customer_segment"),
    **columns_of_type("string", "customer_city", "customer_state", "customer_country"),
}
DIM_PRODUCT_SCHEMA = {
    **columns_of_type("bigint", "product_key", "product_id"),
    "product_name": "string",
    "category_id": "bigint",
    "category_name": "string",
    "department_id": "bigint",
    "department_name": "string",
    "product_price": MONEY,
}
DIM_GEOGRAPHY_SCHEMA = {
    "geography_key": "bigint",
    **columns_of_type(
        "string", "order_city", "order_state", "order_country", "order_region", "market"
    ),
}
DIM_SHIPPING_MODE_SCHEMA = {"shipping_mode_key": "bigint", "shipping_mode": "string"}
DIM_DATE_SCHEMA = {
    "date_key": "int",
    "full_date": "date",
    "day_of_week": "int",
    "day_name": "string",
    **columns_of_type("int", "day_of_month", "week_of_year", "month_num"),
    "month_name": "string",
    **columns_of_type("int", "quarter", "year"),
    "is_weekend": "boolean",
}
OTIF_MONTHLY_SCHEMA = {
    **columns_of_type("int", "year", "month_num"),
    **columns_of_type("bigint", "total_orders", "otif_orders"),
    "otif_rate_pct": "decimal(5,2)",
}
