WITH versions AS (
    SELECT crime_id, count(*) AS n_versions FROM (SELECT DISTINCT * EXCLUDE (id_key) FROM crimes) GROUP BY 1
)
SELECT crime_id, count(*) AS n_rows, n_versions, min(id_key) AS first_id_key, max(id_key) AS last_id_key,
       n_versions > 1 AS is_conflict
FROM crimes JOIN versions USING (crime_id)
GROUP BY crime_id, n_versions
HAVING n_rows > 1
