-- Every row of a table named "delivered", typed, standardised and flagged, beside the raw row.
WITH renamed AS (
    SELECT delivered AS raw,
           * EXCLUDE (customer_id, product_price) RENAME (
               order_customer_id AS customer_id, product_card_id AS product_id,
               sales AS gross_sales,
               order_item_discount AS discount_amount, order_item_total AS net_sales,
               order_item_product_price AS product_price,
               order_profit_per_order AS profit_per_order,
               days_for_shipping_real AS days_shipping_actual,
               days_for_shipment_scheduled AS days_shipping_scheduled,
               late_delivery_risk AS late_delivery_risk_flag)
    FROM delivered
), typed AS (
    SELECT raw,
           try_cast(regexp_extract(
               COLUMNS('^(order_item|order|customer|product|category|department)_id$'),
               '^[0-9]+$') AS BIGINT),
           try_strptime(regexp_replace(regexp_extract(COLUMNS('^(order|shipping)_date$'),
                        '^[0-9][0-9]?/[0-9][0-9]?/[0-9]{4}'), '0000$', ''), '%m/%d/%Y')::DATE,
           try_cast(regexp_extract(
               COLUMNS('^(gross_sales|discount_amount|net_sales|product_price|profit_per_order)$'),
               '^-?[0-9]+(\.[0-9]+)?$') AS DECIMAL(12, 2)),
           try_cast(regexp_extract(order_item_discount_rate, '^-?[0-9]+(\.[0-9]+)?$')
               AS DECIMAL(5, 4))
               AS discount_rate,
           try_cast(regexp_extract(order_item_quantity, '^-?[0-9]+$') AS INT) AS order_quantity,
           try_cast(regexp_extract(COLUMNS('^(days_shipping_.*|late_delivery_risk_flag)$'),
               '^[0-9]+$') AS INT),
           array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(
               trim(COLUMNS('^(delivery_status|shipping_mode|customer_(segment|.name)'
                            || '|market|order_region|product_name)$'), ' '),
               '[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+')], ''),
           upper(trim(order_status, ' ')) AS order_status,
           COLUMNS('^((category|department)_name|(order|customer)_(country|state|city))$')
    FROM renamed
)
SELECT *,
       coalesce(order_status IN ('CANCELED', 'SUSPECTED_FRAUD') OR net_sales < 0
           OR order_quantity < 0, false)
           AS is_return_or_cancellation,
       days_shipping_actual - days_shipping_scheduled AS shipping_delay_days,
       coalesce(shipping_delay_days > 0, false) AS is_late_delivery
FROM typed
