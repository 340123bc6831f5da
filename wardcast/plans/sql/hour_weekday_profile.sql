WITH slots AS (SELECT primary_type, unnest(range(168)) AS slot FROM ${study_types}),
events AS (SELECT id_key, primary_type, dayofweek(event_time) * 24 + hour(event_time) AS slot FROM ${kept_reports})
SELECT primary_type, (slot // 24 + 1)::INT AS day_of_week, (slot % 24)::INT AS event_hour,
       count(id_key) AS n_records,
       n_records / nullif(sum(n_records) OVER (PARTITION BY primary_type), 0) AS share_of_type
FROM slots LEFT JOIN events USING (primary_type, slot)
GROUP BY primary_type, slot
