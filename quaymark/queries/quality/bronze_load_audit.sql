SELECT file_name, count(*) FILTER (record_no <> 1) AS data_records,
       count(*) FILTER (record_no <> 1 AND len(fields) = 53) AS loaded_rows,
       count(*) FILTER (record_no <> 1 AND len(fields) <> 53) AS rejected_records,
       count(*) FILTER (record_no <> 1 AND len(fields) = 53 AND fields[30] IS NULL) AS blank_rows
FROM {{export_fields}}
GROUP BY ALL
