WITH weeks AS (
    SELECT min(event_date) AS week_date, count(*) FILTER (ward = 28 AND primary_type = 'THEFT') AS n_current
    FROM ${dated_reports}
    WHERE event_date BETWEEN DATE '2002-05-05' AND DATE '2023-07-15'
    GROUP BY ${sunday_of(event_date)}
)
SELECT week_date, row_number() OVER in_order::INT - 1 AS row_no, n_current - lag(n_current) OVER in_order AS n_change,
       n_current, lead(n_current) OVER in_order AS n_next
FROM weeks
WINDOW in_order AS (ORDER BY week_date)
QUALIFY n_change IS NOT NULL AND n_next IS NOT NULL
