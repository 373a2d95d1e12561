SELECT shipping_mode, min(promised) AS min_scheduled, max(promised) AS max_scheduled,
       (round(100 * sum(promised) / count(promised)) / 100)::DECIMAL(12, 2) AS avg_scheduled,
       (round(100 * sum(taken) / count(taken)) / 100)::DECIMAL(12, 2) AS avg_actual
FROM (SELECT *, days_shipping_scheduled AS promised, days_shipping_actual AS taken
    FROM {{star_lines}})
WHERE kept AND has_mode
GROUP BY ALL
