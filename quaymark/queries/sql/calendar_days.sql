-- The days of the default calendar.
SELECT strftime(day, '%Y%m%d')::INT AS date_key, day::DATE AS day,
       year(day)::INT AS year, month(day)::INT AS month_num
FROM range(DATE '2015-01-01', DATE '2019-01-01', INTERVAL 1 DAY) days(day)
