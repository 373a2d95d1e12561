WITH span AS (
    SELECT least(2015, min(year(order_date)), min(year(shipping_date))) AS first_year,
           greatest(2018, max(year(order_date)), max(year(shipping_date))) AS last_year
    FROM {{silver_build}}
), days AS (
    SELECT unnest(range(make_date(first_year, 1, 1), make_date(last_year + 1, 1, 1),
               INTERVAL 1 DAY))::DATE AS day
    FROM span
)
SELECT (year(day) * 10000 + month(day) * 100 + day(day))::INT AS date_key, day AS full_date,
       isodow(day)::INT AS day_of_week, dayname(day) AS day_name, day(day)::INT AS day_of_month,
       week(day)::INT AS week_of_year, month(day)::INT AS month_num, monthname(day) AS month_name,
       quarter(day)::INT AS quarter, year(day)::INT AS year, isodow(day) > 5 AS is_weekend
FROM days
