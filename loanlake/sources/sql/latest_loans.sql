SELECT * FROM loans_raw
QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY etl_loaded_at DESC) = 1
