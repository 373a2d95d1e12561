SELECT * EXCLUDE (record_id) FROM {{export_rows}}
