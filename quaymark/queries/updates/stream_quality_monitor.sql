SELECT make_timestamp(epoch_us(sent_at))::DATE AS sent_day, count(*) AS total_rows,
       count(*) - count(DISTINCT feed_id) AS repeated_rows,
       count(*) - count(COLUMNS('^(order_id|order_date|shipping_date)$')) AS "null_\1",
       count(*) FILTER (NOT regexp_matches(order_date, '^[0-9][0-9]?/[0-9][0-9]?/[0-9]{4}'))
           AS invalid_order_date_format,
       count(*) FILTER (NOT regexp_full_match(sales, '-?[0-9]+(\.[0-9]+)?')) AS non_numeric_sales,
       count(*) FILTER (NOT regexp_full_match(order_item_quantity, '-?[0-9]+'))
           AS non_numeric_quantity
FROM order_feed
GROUP BY sent_day
