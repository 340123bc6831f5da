WITH loaded AS (
    FROM ${report_versions}
    WHERE origin = 'crimes'
    QUALIFY row_number() OVER (PARTITION BY crime_id ORDER BY updated_at DESC NULLS LAST, row_key DESC) = 1
),
placed AS (
    SELECT false AS is_after, ${time_of(date_text)} AS event_time, ward, primary_type FROM loaded
    UNION ALL
    SELECT true, ${time_of(date_text)}, ward, primary_type FROM ${merge_revised_reports}
)
SELECT ${sunday_of(event_time)} AS week_start, ward, ${cleaned(primary_type)} AS primary_type,
       count(*) FILTER (NOT is_after) AS n_before, count(*) FILTER (is_after) AS n_after, n_after - n_before AS n_delta
FROM placed
WHERE event_time IS NOT NULL AND ward <> 0 AND primary_type IS NOT NULL
GROUP BY 1, 2, 3
HAVING n_delta <> 0
