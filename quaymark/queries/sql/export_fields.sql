-- The fields of every archived record.
WITH decoded AS (
    SELECT record_id, file_name, record_no, coalesce(array_to_string(
        [chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(record_bytes), '..')], ''), '')
            AS record
    FROM export_records
)
SELECT record_id, file_name, record_no,
       [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE nullif(field, '') END
        FOR field IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM decoded
