-- Per bronze row, by how many cents each formula misses. Quantities may have up to two decimals.
WITH sides AS (
    SELECT is_plain_quantity, price * (quantity // 100000000) AS base,
           [sign(mills) * ((abs(mills) + 5) // 10) FOR mills IN [
               sales // 10000000, total // 10000000, base // 1000000000,
               base * (10000000000 - rate) // 10000000000000000000,
               (base - discount * 100) // 1000000000]] AS cents
    FROM {{raw_numbers}}
)
SELECT is_plain_quantity, abs(cents[1] - cents[3]) AS sales_is_gross,
       abs(cents[1] - cents[4]) AS sales_is_net, abs(cents[2] - cents[5]) AS total_is_net
FROM sides
