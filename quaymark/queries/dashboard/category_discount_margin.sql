WITH categories AS (
    SELECT category_name, sum(net_sales)::DECIMAL(22, 2) AS total_sales,
           10000 * sum(discount_rate) / (10000 * count(discount_rate)) AS avg_discount,
           if(total_sales <> 0, 100 * sum(profit_per_order) / (100 * total_sales), 0)
               AS profit_margin
    FROM {{star_lines}} GROUP BY category_name
)
SELECT *, if(avg_discount IS NULL, NULL, rank() OVER (ORDER BY avg_discount DESC))::INT
           AS discount_rank,
       if(profit_margin IS NULL, NULL, rank() OVER (ORDER BY profit_margin))::INT AS low_margin_rank
FROM categories
