WITH filled AS (
    SELECT name AS column_name, count(*) AS filled,
           count(*) FILTER (trim(value, ' ') = '') AS blanks
    FROM (UNPIVOT orders_raw ON COLUMNS(*)) GROUP BY ALL
), layout AS (
    SELECT column_name, (row_number() OVER ())::INT AS ordinal_position FROM (DESCRIBE orders_raw)
)
SELECT column_name, ordinal_position, 'string' AS data_type,
       (SELECT count(*) FROM orders_raw) AS total_rows,
       (SELECT count(*) FROM orders_raw) - coalesce(filled, 0) AS null_count,
       coalesce(blanks, 0) AS blank_count
FROM layout LEFT JOIN filled USING (column_name)
