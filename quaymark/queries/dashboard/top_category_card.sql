WITH categories AS (
    SELECT year, category_name, sum(net_sales) AS sales, sum(sales) OVER () AS all_sales,
           sum(sales) OVER (PARTITION BY year) AS year_sales
    FROM {{star_lines}} GROUP BY year, category_name
)
SELECT DISTINCT ON (year) year, category_name AS top_category,
       sales::DECIMAL(22, 2) AS category_sales,
       if(all_sales <> 0, sales / all_sales, 0) AS top_category_share,
       if(year_sales <> 0, sales / year_sales, 0) AS share_within_year
FROM categories
WHERE year IS NOT NULL AND sales IS NOT NULL
ORDER BY year, sales DESC, category_name DESC NULLS LAST
