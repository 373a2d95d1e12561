-- The exact figures that the monthly sketches estimate.
WITH periods AS (
    SELECT *, unnest(['month', 'quarter', 'year']) AS period_type
    FROM {{star_lines}}
    WHERE year IS NOT NULL
)
SELECT market, period_type, date_trunc(period_type, order_date)::DATE AS period_start,
       count(*) AS items, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_key) AS customers
FROM periods
GROUP BY ALL
