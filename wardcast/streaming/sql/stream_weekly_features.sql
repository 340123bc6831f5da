WITH counted AS ${stream_weekly_counts}
SELECT week_start, ward, primary_type,
       coalesce(counted.n_current, 0) - coalesce(earlier.n_current, 0) AS n_change,
       coalesce(counted.n_current, 0) AS n_current,
       coalesce(later.n_current, 0) AS n_next
FROM counted
FULL JOIN (SELECT * REPLACE (week_start + 7 AS week_start) FROM counted) AS earlier
    USING (week_start, ward, primary_type)
FULL JOIN (SELECT * REPLACE (week_start - 7 AS week_start) FROM counted) AS later
    USING (week_start, ward, primary_type)
