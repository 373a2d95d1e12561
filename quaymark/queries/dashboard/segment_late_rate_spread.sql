WITH orders AS (
    SELECT year, quarter(order_date)::INT AS quarter, customer_segment, order_id,
           if(order_id IS NULL, order_item_id, NULL), avg(is_late_delivery::INT) AS share
    FROM {{star_lines}}
    WHERE kept AND year IS NOT NULL
    GROUP BY ALL
), rated AS (
    SELECT *, avg(share) OVER (PARTITION BY year, quarter, customer_segment) AS any_rate,
           if(customer_segment IS NULL, NULL, share) AS known_share,
           if(customer_segment IS NULL, NULL, any_rate) AS rate
    FROM orders
), quarters AS (
    SELECT year, quarter, count(DISTINCT customer_segment) AS compared_groups,
           avg(known_share) AS late_delivery_rate,
           min(rate) AS lowest_rate, max(rate) AS highest_rate, max(rate) - min(rate) AS spread,
           count(rate) * var_pop(rate) / nullif(var_pop(known_share), 0) AS chi_square,
           count(*) - count(rate) AS unknown_orders,
           avg(share) FILTER (customer_segment IS NULL) AS unknown_rate
    FROM rated
    GROUP BY ALL
)
SELECT * EXCLUDE (scatter), coalesce(
           chi_square > (compared_groups - 1) * (1 - scatter + 1.6448536269514 * sqrt(scatter)) ** 3,
           false) AS differs
FROM (SELECT *, 2 / 9 / if(compared_groups > 1, compared_groups - 1, NULL) AS scatter FROM quarters)
