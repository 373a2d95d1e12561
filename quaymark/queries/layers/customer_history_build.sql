WITH lines AS MATERIALIZED (
    SELECT *, struct_pack(customer_fname, customer_lname, customer_segment, customer_city,
                          customer_state, customer_country) AS state
    FROM {{silver_build}}
    WHERE customer_id IS NOT NULL
), days AS (
    FROM lines
    QUALIFY order_item_id = max(order_item_id) OVER (PARTITION BY customer_id, order_date)
), starts AS (
    FROM days
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY order_date)
), versions AS (
    SELECT customer_id, (row_number() OVER by_day)::INT AS version_no, order_date AS valid_from,
           lead(order_date) OVER by_day - 1 AS valid_to, valid_to IS NULL AS is_current,
           unnest(state)
    FROM starts
    WINDOW by_day AS (PARTITION BY customer_id ORDER BY order_date)
)
SELECT versions.*, count(*) AS total_order_items, sum(net_sales)::DECIMAL(22, 2) AS total_sales
FROM versions
JOIN lines ON lines.customer_id = versions.customer_id
    AND order_date BETWEEN valid_from AND coalesce(valid_to, DATE '9999-12-31')
GROUP BY ALL
