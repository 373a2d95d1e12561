"""Test silver cleaning and gold modelling rules on synthetic order lines."""

from datetime import date
from decimal import Decimal

import pytest

from quaymark.errors import DataCheckError
from quaymark.layers import gold, silver
from quaymark.layers.dimensions import CUSTOMER, GEOGRAPHY, PRODUCT
from quaymark.quality import audits
from quaymark.sources import schemas
from tests.support import create_df, raw_row, collect_rows


def clean_raw_rows(spark, *rows):
    return silver.build_clean_lines(create_df(spark, schemas.RAW_SCHEMA, rows))


def collect_by_line_id(lines_df, column):
    return dict(lines_df.select("order_item_id", column).collect())


def test_latest_version_uses_timestamp_order_not_string_order(spark):
    lines_df = clean_raw_rows(
        spark,
        raw_row(1, order_date="9/1/2015 9:00", order_id="10"),
        raw_row("01", order_date="12/1/2015 9:00", order_id="11"),
        raw_row(2, order_date="3/5/2017 9:59", order_id="20"),
        raw_row(2, order_date="3/5/2017 10:00", order_id="21"),
        raw_row(3, order_date=None, order_id="30"),
        raw_row(3, order_id="31"),
        raw_row(4, payment_type=None, order_id="49"),
        raw_row(4, payment_type="", order_id="41"),
    )
    assert collect_by_line_id(lines_df, "order_id") == {1: 11, 2: 21, 3: 31, 4: 41}


def test_latest_version_ignores_time_when_date_is_invalid(spark):
    rows = [
        raw_row(1, order_date="2/30/2017 9:00", payment_type="CARD"),
        raw_row(1, order_date=None, payment_type="CASH"),
    ]
    (latest_row,) = silver.get_latest_versions(
        create_df(spark, schemas.RAW_SCHEMA, rows)
    ).collect()
    assert latest_row.payment_type == "CASH"


def test_does_not_fall_back_to_older_version_when_latest_is_quarantined(spark):
    rows = [
        raw_row(1),
        raw_row(1, order_date="3/6/2017", shipping_date="2/30/2017"),
        raw_row("x"),
    ]
    raw_df = create_df(spark, schemas.RAW_SCHEMA, rows)
    (no_dates_row,) = silver.get_undated_versions(
        silver.get_latest_versions(raw_df)
    ).collect()
    (no_id_row,) = silver.get_rows_without_id(raw_df).collect()

    assert silver.build_clean_lines(raw_df).isEmpty()
    assert (no_dates_row.reason, no_dates_row.raw_shipping_date) == (
        "no_dates",
        "2/30/2017",
    )
    assert (no_dates_row.order_date, no_dates_row.shipping_date) == (
        date(2017, 3, 6),
        None,
    )
    assert (no_id_row.reason, no_id_row.raw_order_item_id) == ("no_id", "x")


def test_returns_and_cancellations_are_retained_and_flagged(spark):
    lines_df = clean_raw_rows(
        spark,
        raw_row(1, order_item_quantity="-2"),
        raw_row(2, order_item_total="-10", order_item_quantity=None),
        raw_row(3, order_status=" canceled "),
        raw_row(4, order_status="SUSPECTED_FRAUD"),
        raw_row(5, order_item_total="-0.004"),
        raw_row(6, order_item_total=None, order_item_quantity=None, order_status=None),
    )
    flags = collect_by_line_id(lines_df, "is_return_or_cancellation")
    assert flags == {1: True, 2: True, 3: True, 4: True, 5: False, 6: False}


def test_late_delivery_flag_uses_shipping_days_and_defaults_to_false(spark):
    lines_df = clean_raw_rows(
        spark,
        raw_row(1, days_for_shipping_real="5", late_delivery_risk="0"),
        raw_row(2, days_for_shipping_real="4", late_delivery_risk="1"),
        raw_row(3, days_for_shipping_real=""),
    )
    assert collect_by_line_id(lines_df, "shipping_delay_days") == {1: 1, 2: 0, 3: None}
    assert collect_by_line_id(lines_df, "is_late_delivery") == {
        1: True,
        2: False,
        3: False,
    }


def test_clean_lines_match_schema_and_exclude_contact_details(spark):
    columns = clean_raw_rows(spark, raw_row(1)).dtypes
    assert columns == list(schemas.CLEAN_SCHEMA.items())
    assert not {"customer_email", "customer_password", "customer_street"} & set(
        dict(columns)
    )


def test_customer_and_product_attributes_come_from_single_source_row(spark):
    lines_df = clean_raw_rows(
        spark,
        raw_row(
            1, customer_city="Old", customer_state="S", order_item_product_price="9.99"
        ),
        raw_row(
            2,
            customer_city="New",
            order_date="4/1/2017",
            order_item_product_price="12.5",
        ),
        raw_row(3, customer_city="Older", order_date="1/1/2017"),
    )
    (customer,), (product,) = (
        CUSTOMER.build(lines_df).collect(),
        PRODUCT.build(lines_df).collect(),
    )
    fact_df = gold.build_fact(lines_df)
    assert (customer.customer_city, customer.customer_state) == ("New", None)
    assert product.product_price == Decimal("9.99")
    assert collect_by_line_id(fact_df, "customer_key") == dict.fromkeys(
        [1, 2, 3], customer.customer_key
    )
    assert fact_df.dtypes == list(schemas.FACT_SCHEMA.items())


def test_geography_with_null_in_natural_key_resolves_only_when_null_safe(spark):
    lines_df = clean_raw_rows(
        spark, raw_row(1, order_state=None), raw_row(2, order_city=None)
    )
    keys_by_city = {
        row["order_city"]: row["geography_key"]
        for row in collect_rows(GEOGRAPHY.build(lines_df))
    }
    assert keys_by_city["A"] != keys_by_city[None]
    assert collect_by_line_id(gold.build_fact(lines_df), "geography_key") == {
        1: None,
        2: None,
    }
    keys_by_line_id = collect_by_line_id(
        gold.build_fact(lines_df, null_safe=True), "geography_key"
    )
    assert keys_by_line_id == {1: keys_by_city["A"], 2: keys_by_city[None]}


def test_rejects_raw_table_with_schema_mismatch(spark):
    reordered_df = create_df(spark, schemas.RAW_SCHEMA, []).select(
        *reversed(schemas.RAW_COLUMNS)
    )
    with pytest.raises(DataCheckError, match="declared schema"):
        audits.profile_completeness(reordered_df)
