SELECT shipping_mode, days_shipping_scheduled, days_shipping_actual, count(*) AS row_count
FROM {{star_lines}}
WHERE kept AND shipping_mode = 'Second Class'
GROUP BY ALL
