WITH lines AS (FROM {{star_lines}}), leaders AS (
    SELECT category_name FROM lines GROUP BY category_name HAVING sum(net_sales) IS NOT NULL
    QUALIFY rank() OVER (ORDER BY sum(net_sales) DESC) <= 5
), cells AS (
    SELECT category_name, unnest(range(DATE '2015-01-01', DATE '2019-01-01', INTERVAL 1 MONTH))
               AS month
    FROM leaders
)
SELECT cells.category_name, year(month)::INT AS year, month(month)::INT AS month_num,
       coalesce(sum(order_quantity), 0)::BIGINT AS units_sold,
       count(DISTINCT order_date) AS active_days,
       if(active_days > 0, units_sold / active_days, 0) AS velocity
FROM cells LEFT JOIN (FROM lines WHERE kept) sold
  ON sold.category_name IS NOT DISTINCT FROM cells.category_name
      AND date_trunc('month', order_date) = month
GROUP BY cells.category_name, month
