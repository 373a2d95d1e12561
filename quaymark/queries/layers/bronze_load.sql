SELECT * EXCLUDE (file_name) FROM {{stream_bronze_ingest}}
