SELECT shipping_mode, delivery_status, count(*) AS row_count,
       (round(10000 * row_count / sum(row_count) OVER ()) / 100)::DECIMAL(5, 2) AS pct_of_mode
FROM {{star_lines}}
WHERE kept AND shipping_mode = 'Second Class'
GROUP BY shipping_mode, delivery_status
