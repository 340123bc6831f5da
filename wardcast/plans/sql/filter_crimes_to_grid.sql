SELECT id_key, event_time, event_date, year(event_date)::INT AS event_year, month(event_date)::INT AS event_month,
       ${week_text_of(event_date)} AS week_text, ${yearweek_of(event_date)} AS yearweek,
       hour(event_time)::INT AS event_hour, ward, primary_type, latitude, longitude
FROM ${kept_reports}
