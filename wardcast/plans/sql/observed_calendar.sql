SELECT event_date, row_number() OVER in_order AS date_id, ${yearweek_of(event_date)} AS yearweek,
       (event_date - lag(event_date) OVER in_order - 1)::INT AS n_missing_before
FROM ${observed_days}
WINDOW in_order AS (ORDER BY event_date)
