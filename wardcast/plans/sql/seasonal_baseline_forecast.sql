WITH days AS (FROM ${daily_type_counts} QUALIFY count(*) OVER (PARTITION BY event_date) = 3),
train AS (FROM days WHERE event_date <= DATE '2018-10-15'),
by_weekday AS (SELECT primary_type, weekday_text, avg(n_records) AS weekday_mean FROM train GROUP BY ALL),
by_type AS (SELECT primary_type, avg(n_records) AS type_mean FROM train GROUP BY ALL)
SELECT event_date, primary_type, n_records AS n_actual, coalesce(weekday_mean, type_mean) AS forecast,
       abs(n_actual - forecast) / (n_actual + 0.5) AS fractional_error
FROM days LEFT JOIN by_weekday USING (primary_type, weekday_text) LEFT JOIN by_type USING (primary_type)
WHERE event_date > DATE '2018-10-15'
