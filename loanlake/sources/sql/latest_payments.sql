SELECT * FROM payments_raw
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY etl_loaded_at DESC) = 1
