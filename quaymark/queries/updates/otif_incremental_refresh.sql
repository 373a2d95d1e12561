WITH merged AS MATERIALIZED (FROM {{fact_merge_feed}}), judged AS (
    SELECT year, month_num, [order_id] AS one_order,
           is_return_or_cancellation OR coalesce(shipping_delay_days, 0) > 0 AS fails
    FROM merged JOIN {{calendar_days}} ON date_key = order_date_key
), touched AS (
    SELECT order_date_key FROM merged WHERE merge_action <> 'untouched'
    UNION
    SELECT order_date_key FROM fact_order_items
    SEMI JOIN (FROM merged WHERE merge_action = 'updated') USING (order_item_id)
)
SELECT *, year * 100 + month_num IN (SELECT order_date_key // 100 FROM touched) AS restated
FROM {{otif_of_lines}}
