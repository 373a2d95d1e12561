WITH modes AS (
    SELECT year, shipping_mode, count(*) / sum(count(*)) OVER (PARTITION BY year) AS share,
           avg(is_late_delivery::INT) AS rate
    FROM {{star_lines}}
    WHERE kept AND year IS NOT NULL
    GROUP BY year, shipping_mode
), pairs AS (
    SELECT coalesce(this.year, earlier.year + 1) AS year,
           coalesce(this.shipping_mode, earlier.shipping_mode) AS shipping_mode,
           coalesce(this.share, 0) AS line_share, coalesce(earlier.share, 0) AS prior_line_share,
           this.rate AS late_rate, earlier.rate AS prior_late_rate
    FROM modes this
    FULL JOIN modes earlier
        ON this.year = earlier.year + 1
        AND this.shipping_mode IS NOT DISTINCT FROM earlier.shipping_mode
)
SELECT *,
       coalesce(late_rate - prior_late_rate, 0) * (line_share + prior_line_share) / 2
           AS rate_effect,
       coalesce(line_share * late_rate, 0) - coalesce(prior_line_share * prior_late_rate, 0)
           - rate_effect AS mix_effect
FROM pairs
WHERE year IN (SELECT year FROM modes) AND year - 1 IN (SELECT year FROM modes)
