WITH lines AS (FROM {{star_lines}} WHERE year IS NOT NULL), segments AS (
    SELECT year, market, customer_segment AS top_segment,
           count(DISTINCT one_customer) AS segment_customers
    FROM lines GROUP BY ALL
), totals AS (
    SELECT year, market, count(DISTINCT one_customer) AS total_customers FROM lines GROUP BY ALL
)
SELECT DISTINCT ON (segments.year, segments.market) segments.*, total_customers,
       segment_customers / total_customers AS top_segment_share
FROM segments JOIN totals ON totals.year = segments.year
    AND totals.market IS NOT DISTINCT FROM segments.market
ORDER BY segment_customers DESC, top_segment DESC NULLS LAST
