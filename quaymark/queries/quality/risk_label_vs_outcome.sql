SELECT late_delivery_risk_flag AS risk_label, count(*) AS row_count,
       count(*) FILTER (is_late_delivery) AS late_rows,
       (round(100 * sum(shipping_delay_days) / row_count) / 100)::DECIMAL(12, 2) AS avg_day_diff,
       (round(10000 * late_rows / row_count) / 100)::DECIMAL(5, 2) AS pct_actually_late,
       (round(10000 * late_rows / sum(row_count) OVER ()) / 100)::DECIMAL(5, 2) AS pct_of_valid_rows
FROM {{cleaned_bronze}}
WHERE risk_label IS NOT NULL AND shipping_delay_days IS NOT NULL
GROUP BY risk_label
