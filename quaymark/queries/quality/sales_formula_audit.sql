WITH gaps AS (UNPIVOT {{formula_gaps}} ON COLUMNS('_is_') INTO NAME formula VALUE gap)
SELECT formula, count(gap) AS checked_rows, count(*) FILTER (gap > 0) AS mismatch_rows,
       (coalesce(sum(gap), 0)::DECIMAL(22, 0) * 0.01)::DECIMAL(22, 2) AS total_gap
FROM (VALUES ('sales_is_gross'), ('sales_is_net'), ('total_is_net')) formulas(formula)
LEFT JOIN gaps USING (formula)
GROUP BY ALL
