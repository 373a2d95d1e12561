SELECT min(sales) / 1e10 AS min_sales, max(sales) / 1e10 AS max_sales,
       (round(sum(sales) // count(sales) // 10000000 / 10) / 100)::DECIMAL(22, 2) AS avg_sales,
       median(sales / 1e10) AS median_sale,
       min(quantity) / 1e10 AS min_qty, max(quantity) / 1e10 AS max_qty,
       min(price) / 1e10 AS min_price, max(price) / 1e10 AS max_price
FROM {{raw_numbers}}
