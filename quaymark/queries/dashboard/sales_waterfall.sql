SELECT year, unnest(['Gross Sales', 'Discounts']) AS waterfall_category,
       unnest([sum(gross_sales), -sum(discount_amount)])::DECIMAL(22, 2) AS amount
FROM {{star_lines}}
WHERE year IS NOT NULL
GROUP BY year
