SELECT crime_id, delivery_id, date_text, primary_type, ward, arrest, updated_on,
       count(DISTINCT delivery_id) OVER report AS n_deliveries, min(published_at) OVER report AS first_published_at
FROM crime_feed
WINDOW report AS (PARTITION BY crime_id)
QUALIFY row_number() OVER (report ORDER BY ${time_of(updated_on)} DESC NULLS LAST, delivery_id DESC) = 1
