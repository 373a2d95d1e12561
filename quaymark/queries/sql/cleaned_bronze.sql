-- Every bronze row, cleaned. The latest version of each line is marked as chosen.
WITH delivered AS (FROM orders_raw)
SELECT *, order_item_id IS NOT NULL AND 1 = row_number() OVER (
           PARTITION BY order_item_id
           ORDER BY order_date + coalesce(try_strptime(regexp_extract(
                        raw.order_date, '^[0-9]+/[0-9]+/[0-9]{4} ([0-9][0-9]?:[0-9][0-9])', 1),
                        '%H:%M')::TIME,
                        TIME '00:00') DESC NULLS LAST,
                    [(value IS NOT NULL, value) FOR value IN to_json(raw)->>'$.*'] DESC)
                        AS is_chosen
FROM {{cleaned_rows}}
