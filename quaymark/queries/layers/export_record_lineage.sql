WITH numbered AS MATERIALIZED (
    SELECT record_id, order_item_id AS id_text,
           struct_pack(*COLUMNS(* EXCLUDE (record_id, file_name))) AS fields
    FROM {{export_rows}}
), orders_raw AS MATERIALIZED (
    SELECT unnest(fields) FROM numbered
), compared AS (
    SELECT record_id, order_item_id, order_date - shipping_date IS NOT NULL AS is_dated,
           fields IS NOT DISTINCT FROM raw AS is_equal,
           min(record_id) FILTER (is_equal) OVER (PARTITION BY order_item_id) AS chosen_record_id
    FROM numbered
    LEFT JOIN (FROM {{cleaned_bronze}} WHERE is_chosen) chosen
        ON order_item_id = try_cast(regexp_extract(id_text, '^[0-9]+$') AS BIGINT)
)
SELECT record_id, file_name, record_no,
       CASE WHEN compared.record_id IS NULL THEN 'rejected'
            WHEN order_item_id IS NULL THEN 'no_id'
            WHEN record_id <> chosen_record_id THEN if(is_equal, 'copy', 'superseded')
            ELSE if(is_dated, 'loaded', 'no_dates') END AS fate,
       order_item_id, chosen_record_id
FROM export_records
LEFT JOIN compared USING (record_id)
WHERE record_no <> 1
