SELECT order_country, sum(net_sales)::DECIMAL(22, 2) AS total_sales,
       count(DISTINCT one_order) AS total_orders, count(DISTINCT one_customer) AS total_customers
FROM {{star_lines}}
GROUP BY ALL
