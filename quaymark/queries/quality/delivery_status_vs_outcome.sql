SELECT delivery_status = 'Late Delivery' AS status_says_late,
       late_delivery_risk_flag > 0 AS label_says_late,
       shipping_delay_days > 0 AS days_say_late, count(*) AS row_count
FROM {{cleaned_bronze}}
GROUP BY ALL
