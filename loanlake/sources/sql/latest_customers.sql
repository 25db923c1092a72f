SELECT * FROM crm_raw
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY etl_loaded_at DESC) = 1
