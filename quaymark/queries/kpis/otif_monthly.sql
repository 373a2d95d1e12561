WITH judged AS (FROM {{star_lines}} WHERE year IS NOT NULL)
SELECT * FROM {{otif_of_lines}}
