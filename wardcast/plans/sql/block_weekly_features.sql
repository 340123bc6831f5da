WITH counted AS (
    SELECT week_start, ward, ${cleaned(block_name)} AS block_name, primary_type, count(*) AS n
    FROM ${kept_reports}
    GROUP BY 1, 2, 3, 4
)
SELECT week_start, ward, block_name, primary_type,
       if(week_start > DATE '2002-05-05', coalesce(earlier.n, 0), NULL) AS n_previous,
       counted.n AS n_current,
       if(week_start < DATE '2023-07-09', coalesce(later.n, 0), NULL) AS n_next,
       n_current - n_previous AS n_change
FROM counted
LEFT JOIN (SELECT * REPLACE (week_start + 7 AS week_start) FROM counted) AS earlier
    USING (week_start, ward, block_name, primary_type)
LEFT JOIN (SELECT * REPLACE (week_start - 7 AS week_start) FROM counted) AS later
    USING (week_start, ward, block_name, primary_type)
