SELECT event_date, primary_type, event_year::VARCHAR AS year_text, week_text,
       (isodow(event_date) - 1)::VARCHAR AS weekday_text, count(*) AS n_records
FROM ${build_map_subset}
GROUP BY ALL
