WITH orders_raw AS MATERIALIZED (FROM {{bronze_load}}), judged AS (
    SELECT year(order_date)::INT AS year, month(order_date)::INT AS month_num,
           [order_id] AS one_order,
           is_return_or_cancellation OR is_late_delivery AS fails
    FROM {{silver_build}}
)
SELECT * FROM {{otif_of_lines}}
