SELECT sent_day, shipping_mode, count(*) AS messages,
       count(*) FILTER (is_late_delivery) AS late_messages,
       avg(is_late_delivery::INT) AS late_rate
FROM {{cleaned_feed}}
WHERE shipping_date IS NOT NULL AND NOT is_return_or_cancellation
GROUP BY ALL
