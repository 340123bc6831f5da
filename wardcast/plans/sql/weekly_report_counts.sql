SELECT yearweek, ward, primary_type, count(*) AS n_records, min(event_date) AS first_date, min(id_key) AS first_id_key
FROM ${filter_crimes_to_grid}
GROUP BY ALL
