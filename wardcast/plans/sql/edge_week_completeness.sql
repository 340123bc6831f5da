SELECT ${yearweek_of(event_date)} AS yearweek, if(event_date < DATE '2002-10-01', 'start', 'end') AS edge,
       min(event_date) AS first_date, max(event_date) AS last_date,
       count(DISTINCT event_date)::INT AS n_days, count(*) AS n_records, n_days = 7 AS is_complete
FROM ${dated_reports}
WHERE ward > 0 AND event_date NOT BETWEEN DATE '2002-10-01' AND DATE '2022-11-01'
GROUP BY 1, 2
