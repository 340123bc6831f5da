SELECT yearweek, if(event_date < DATE '2002-10-06', 'start', 'end') AS edge,
       min(event_date) AS first_date, max(event_date) AS last_date,
       count(DISTINCT event_date)::INT AS n_days, count(*) AS n_records, n_days = 7 AS is_complete
FROM ${filter_crimes_to_grid}
WHERE event_date NOT BETWEEN DATE '2002-10-06' AND DATE '2022-10-29'
GROUP BY 1, 2
