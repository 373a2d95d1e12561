WITH phases AS (
    SELECT category_name, order_date >= DATE '2018-07-01' AS after,
           sum(discount_rate * 10000) / (count(discount_rate) * 10000) AS discount,
           if(sum(net_sales) <> 0, sum(profit_per_order * 100) / sum(net_sales * 100), 0) AS margin
    FROM {{star_lines}}
    WHERE order_date - DATE '2018-07-01' BETWEEN -90 AND 89
    GROUP BY ALL
), gaps AS (
    SELECT own.*, own.discount - median(other.discount) AS discount_gap,
           own.margin - median(other.margin) AS margin_gap
    FROM phases own
    LEFT JOIN phases other
        ON own.after = other.after AND own.category_name IS DISTINCT FROM other.category_name
    GROUP BY own.category_name, own.after, own.discount, own.margin
)
SELECT category_name,
       max(discount) FILTER (NOT after) AS avg_discount_before,
       max(discount) FILTER (after) AS avg_discount_after,
       max(margin) FILTER (NOT after) AS profit_margin_before,
       max(margin) FILTER (after) AS profit_margin_after,
       max(discount_gap) FILTER (NOT after) AS discount_gap_before,
       max(discount_gap) FILTER (after) AS discount_gap_after,
       max(margin_gap) FILTER (NOT after) AS margin_gap_before,
       max(margin_gap) FILTER (after) AS margin_gap_after,
       (abs(discount_gap_after) < abs(discount_gap_before))::INT
           + (abs(margin_gap_after) < abs(margin_gap_before))::INT = 2 AS moved_closer
FROM gaps
GROUP BY category_name
