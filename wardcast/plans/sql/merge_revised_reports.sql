SELECT * EXCLUDE (row_key, updated_at), crime_id NOT IN (SELECT crime_id FROM crimes) AS is_new
FROM ${report_versions}
QUALIFY row_number() OVER (
    PARTITION BY crime_id ORDER BY updated_at DESC NULLS LAST, origin = 'crime_feed' DESC, row_key DESC
) = 1
