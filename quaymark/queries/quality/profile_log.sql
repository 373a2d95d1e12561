WITH counts AS (
    SELECT count(*) - count(
               COLUMNS('^(order_id|(order|shipping)_date|sales|delivery_status|.*_zipcode)$'))
               AS "Completeness null_\1",
           count(*) - count(COLUMNS('^order_(?:item_)?(customer_id|quantity|product_price)$'))
               AS "Completeness null_\1",
           count(*) - count(DISTINCT order_item_id) AS "Uniqueness duplicate_order_item_id",
           count(*) - count(DISTINCT orders_raw) AS "Uniqueness full_row_duplicates",
           count(*) FILTER (NOT regexp_full_match(sales, '-?[0-9]+(\.[0-9]+)?'))
               AS "Validity non_numeric_sales",
           count(*) FILTER (NOT regexp_full_match(order_item_quantity, '-?[0-9]+'))
               AS "Validity non_numeric_quantity",
           count(*) FILTER (NOT regexp_matches(order_date, '^[0-9][0-9]?/[0-9][0-9]?/[0-9]{4}'))
               AS "Validity invalid_order_date_format",
           count(*) FILTER (try_cast(regexp_extract(order_item_quantity, '^-?[0-9]+$')
               AS DOUBLE) < 0
                            OR try_cast(regexp_extract(sales, '^-?[0-9]+(\.[0-9]+)?$')
                                AS DOUBLE) < 0)
               AS "Validity negative_quantity_or_sales",
           count(DISTINCT COLUMNS('^(delivery_status|shipping_mode|order_status)$'))
               AS "Consistency categorical_variants_\1",
           count(*) FILTER (regexp_full_match(late_delivery_risk, '0+')
                            AND try_cast(regexp_extract(days_for_shipping_real, '^[0-9]+$')
                                AS HUGEINT)
                              > try_cast(regexp_extract(days_for_shipment_scheduled, '^[0-9]+$')
                                  AS HUGEINT))
               AS "Accuracy late_delivery_risk_vs_actual_mismatch",
           (SELECT count(*) FROM {{formula_gaps}} WHERE is_plain_quantity AND sales_is_net > 0)
               AS "Accuracy sales_formula_mismatch",
           (SELECT count(*) FROM {{shipped_before_ordered}})
               AS "Accuracy shipping_before_order_date",
           (SELECT count(*) FROM {{raw_numbers}} WHERE discount >= 50000000)
               AS "Accuracy sales_column_is_gross_not_net"
    FROM orders_raw
)
SELECT split_part(name, ' ', 2) AS check_name, split_part(name, ' ', 1) AS check_category,
       value AS issue_count
FROM (UNPIVOT counts ON COLUMNS(*))
