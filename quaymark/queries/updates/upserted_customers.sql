-- The upserted customer dimension without the keys that new customers are given.
WITH newest AS (
    SELECT COLUMNS('^customer_') FROM {{cleaned_feed}} WHERE customer_id IS NOT NULL
    QUALIFY feed_id = max(feed_id) OVER (PARTITION BY customer_id)
), upserted AS (
    SELECT customer_key, newest.* FROM newest LEFT JOIN dim_customer USING (customer_id)
    UNION ALL BY NAME
    SELECT * FROM dim_customer ANTI JOIN newest USING (customer_id)
), unchanged AS (
    SELECT *, count(*) AS copies FROM (FROM upserted UNION ALL BY NAME FROM dim_customer)
    GROUP BY ALL HAVING copies = 2
)
SELECT * RENAME (customer_key AS previous_key),
       CASE WHEN customer_key IS NULL THEN 'inserted'
            WHEN customer_key IN (SELECT customer_key FROM unchanged) THEN 'unchanged'
            ELSE 'updated' END AS merge_action
FROM upserted
