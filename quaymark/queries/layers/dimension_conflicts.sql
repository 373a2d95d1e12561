WITH lines AS (FROM {{silver_build}}), entities AS (
    SELECT 'customer' AS entity, customer_id AS natural_id,
           count(DISTINCT struct_pack(*COLUMNS('^customer_'))) AS version_count,
           count(*) AS line_count
    FROM lines GROUP BY customer_id
    UNION ALL
    SELECT 'product', product_id,
           count(DISTINCT struct_pack(*COLUMNS('^(product|category|department)_'))), count(*)
    FROM lines GROUP BY product_id
)
SELECT * FROM entities WHERE natural_id IS NOT NULL AND version_count > 1
