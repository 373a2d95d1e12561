WITH years AS (
    SELECT year, coalesce(sum(gross_sales), 0) AS gross,
           gross - coalesce(sum(discount_amount), 0) AS discounted,
           coalesce(sum(net_sales), 0) AS net, coalesce(sum(profit_per_order), 0) AS profit
    FROM {{star_lines}}
    WHERE year IS NOT NULL
    GROUP BY year
), levels AS (
    SELECT year, unnest([1, 2, 3, 4]) AS step_no,
           unnest(['Gross Sales', 'Discounts', 'Unexplained', 'Costs']) AS step,
           unnest([gross, discounted, net, profit])::DECIMAL(22, 2) AS running_total
    FROM years
)
SELECT year, step_no, step,
       (running_total - lag(running_total, 1, 0) OVER (PARTITION BY year ORDER BY step_no))
           ::DECIMAL(22, 2) AS amount,
       running_total
FROM levels
