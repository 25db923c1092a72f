SELECT
    coalesce(id, customer_id) AS customer_id,
    @landed(name) AS name,
    @landed(phone_number) AS phone_number,
    @landed(email) AS email,
    @landed(address) AS address,
    @landed(risk_category) AS risk_category,
    @landed(last_updated) AS last_updated,
    coalesce(last_file, source_file) AS source_file,
    coalesce(last_at, @utc(updated_at)) AS updated_at
FROM latest_customers
FULL JOIN (SELECT * FROM landed_changes WHERE source = 'crm') ON id = customer_id
