-- The dense weekly panel, with each cell's neighbours.
WITH counted AS (SELECT week_start, ward, primary_type, count(*) AS n FROM ${kept_reports} GROUP BY ALL),
cells AS (SELECT *, unnest((SELECT list(week) FROM ${observed_weeks} AS week), recursive := true) FROM ${study_series})
SELECT week_date, ward, primary_type,
       lag(coalesce(n, 0)) OVER in_order AS n_previous,
       coalesce(n, 0) AS n_current,
       lead(coalesce(n, 0)) OVER in_order AS n_next
FROM cells LEFT JOIN counted USING (week_start, ward, primary_type)
WINDOW in_order AS (PARTITION BY ward, primary_type ORDER BY week_date)
