WITH spellings AS (
    UNPIVOT (SELECT delivery_status, shipping_mode, order_status, customer_segment, market,
                    order_region, product_name, customer_fname, customer_lname FROM orders_raw)
    ON COLUMNS(*) INTO NAME column_name VALUE raw_value
)
SELECT column_name, raw_value,
       array_to_string([
           CASE WHEN column_name = 'order_status'
               THEN upper(run) ELSE upper(run[1]) || lower(run[2:]) END
           FOR run IN regexp_extract_all(trim(raw_value, ' '), '[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+')],
           '')
           AS clean_value,
       count(*) AS row_count
FROM spellings
GROUP BY column_name, raw_value
