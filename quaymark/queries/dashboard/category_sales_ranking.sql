WITH categories AS (
    SELECT category_name, sum(net_sales)::DECIMAL(22, 2) AS total_sales,
           if(sum(total_sales) OVER () <> 0, total_sales / sum(total_sales) OVER (), 0)
               AS sales_share,
           total_sales / count(DISTINCT one_order) AS avg_order_value,
           coalesce(sum(order_quantity) FILTER (kept) / count(DISTINCT order_date_key)
               FILTER (kept), 0) AS velocity
    FROM {{star_lines}} GROUP BY category_name
)
SELECT *, (rank() OVER (ORDER BY coalesce(total_sales, 0) DESC))::INT AS sales_rank,
       (rank() OVER (ORDER BY velocity DESC))::INT AS velocity_rank
FROM categories
