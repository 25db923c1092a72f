SELECT * FROM calls_raw
QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY etl_loaded_at DESC) = 1
