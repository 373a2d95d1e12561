SELECT year, month_num, category_name, department_name, total_sales, category_rank_by_sales
FROM {{product_velocity}}
WHERE category_rank_by_sales <= 5
