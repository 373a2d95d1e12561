WITH categories AS (
    SELECT year, category_name,
           coalesce(100 * sum(order_quantity) FILTER (kept) / count(DISTINCT order_date)
               FILTER (kept), 0)
               AS hundredths,
           rank() OVER (PARTITION BY year ORDER BY hundredths DESC) AS place
    FROM {{star_lines}} WHERE year IS NOT NULL GROUP BY year, category_name
)
SELECT year,
       (round(round(avg(hundredths) FILTER (place <= 5), 8)) / 100)::DECIMAL(22, 2) || ' Units/Day'
           AS avg_sales_velocity,
       (round(min(hundredths)) / 100)::DECIMAL(22, 2) || ' Units/Day' AS slowest_sales_velocity,
       first(category_name ORDER BY hundredths, category_name DESC NULLS LAST) AS slowest_category
FROM categories
GROUP BY year
