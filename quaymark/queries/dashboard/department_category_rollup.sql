WITH levels AS (
    SELECT grouping(department_name) + grouping(category_name) AS height, department_name,
           category_name,
           count(*) AS total_order_items, sum(net_sales)::DECIMAL(22, 2) AS total_sales
    FROM {{star_lines}} GROUP BY ROLLUP (department_name, category_name)
)
SELECT ['category', 'department', 'total'][child.height + 1] AS row_level, child.* EXCLUDE (height),
       if(parent.total_sales <> 0, child.total_sales / parent.total_sales, 0) AS share_of_parent
FROM levels child JOIN levels parent ON parent.height = least(child.height + 1, 2)
 AND parent.department_name IS NOT DISTINCT FROM if(child.height = 0, child.department_name, NULL)
