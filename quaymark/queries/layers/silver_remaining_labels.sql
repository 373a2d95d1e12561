WITH labels AS (
    SELECT unnest(['delivery_status', 'shipping_mode']) AS column_name,
           unnest([delivery_status, shipping_mode]) AS clean_value
    FROM {{silver_build}}
)
SELECT column_name, clean_value, count(*) AS row_count FROM labels GROUP BY ALL
