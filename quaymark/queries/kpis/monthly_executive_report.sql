WITH lines AS (
    SELECT *, make_date(year, month_num, 1) AS month FROM {{star_lines}} WHERE has_product
               AND year IS NOT NULL
), months AS (
    SELECT month, sum(net_sales)::DECIMAL(22, 2) AS total_revenue,
           sum(order_quantity)::BIGINT AS total_quantity,
           count(DISTINCT customer_key) AS unique_customers, count(DISTINCT order_id) AS orders,
           lag(total_revenue, 12) OVER (ORDER BY month) AS earlier
    FROM lines GROUP BY month
)
SELECT month, total_revenue, total_quantity, unique_customers,
       (round(100 * total_revenue / nullif(orders, 0)) / 100)::DECIMAL(22, 2) AS avg_order_value,
       top_category, category_revenue,
       (round(1000000 * category_revenue / nullif(100 * total_revenue, 0)) / 100)::DECIMAL(22, 2)
           AS category_contribution_pct,
       (round(1000000 * (total_revenue - earlier) / nullif(100 * earlier, 0)) / 100)::DECIMAL(22, 2)
           AS yoy_growth_pct
FROM months JOIN (
    SELECT DISTINCT ON (month) month, category_name AS top_category,
           sum(net_sales)::DECIMAL(22, 2) AS category_revenue
    FROM lines GROUP BY ALL ORDER BY month, category_revenue DESC NULLS FIRST,
    top_category NULLS LAST
) USING (month)
ORDER BY month DESC LIMIT 6
