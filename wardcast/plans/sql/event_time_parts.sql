SELECT id_key, event_time, event_time::DATE AS event_date,
       year(event_time)::INT AS event_year, month(event_time)::INT AS event_month,
       ${yearweek_of(event_time)} AS yearweek,
       dayofweek(event_time)::INT + 1 AS day_of_week, hour(event_time)::INT AS event_hour,
       ward, primary_type, 1 AS n_events, latitude, longitude
FROM (SELECT *, ${time_of(date_text)} AS event_time FROM crimes)
