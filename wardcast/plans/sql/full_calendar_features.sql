WITH counted AS (SELECT week_start, ward, primary_type, count(*) AS n FROM ${kept_reports} GROUP BY ALL),
cells AS (
    SELECT unnest(generate_series(DATE '2002-05-05', DATE '2023-07-09', INTERVAL 7 DAYS))::DATE AS week_start, *
    FROM ${study_series}
)
SELECT *, lead(n_current) OVER in_order AS n_next,
       n_current - lag(n_current) OVER in_order AS n_change,
       lag(n_current, 52) OVER in_order AS n_year_ago,
       if(row_number() OVER in_order < 4, NULL, avg(n_current) OVER (in_order ROWS 3 PRECEDING)) AS mean_4_weeks
FROM (SELECT cells.*, coalesce(n, 0) AS n_current FROM cells LEFT JOIN counted USING (week_start, ward, primary_type))
WINDOW in_order AS (PARTITION BY ward, primary_type ORDER BY week_start)
