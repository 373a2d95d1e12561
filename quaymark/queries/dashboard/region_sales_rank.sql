WITH lines AS (FROM {{star_lines}}), regions AS (
    SELECT order_region FROM dim_geography UNION SELECT NULL FROM lines WHERE NOT has_place
), cells AS (
    SELECT unnest(range(2015, 2019))::INT AS year, order_region FROM regions
)
SELECT cells.year, cells.order_region, sum(net_sales)::DECIMAL(22, 2) AS total_sales,
       (rank() OVER (PARTITION BY cells.year ORDER BY coalesce(total_sales, 0) DESC))::INT
           AS sales_rank
FROM cells LEFT JOIN lines ON lines.year = cells.year
    AND lines.order_region IS NOT DISTINCT FROM cells.order_region
GROUP BY cells.year, cells.order_region
