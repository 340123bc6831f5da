WITH cells AS (SELECT unnest((SELECT list(event_date) FROM ${observed_days})) AS event_date, * FROM ${study_series})
SELECT *, row_number() OVER (ORDER BY event_date, ward, primary_type) AS grid_id FROM cells
