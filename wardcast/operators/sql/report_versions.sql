SELECT *, ${time_of(updated_on)} AS updated_at
FROM (
    SELECT * EXCLUDE (id_key), 'crimes' AS origin, id_key AS row_key FROM crimes
    UNION ALL
    SELECT * EXCLUDE (delivery_id, published_at), 'crime_feed', delivery_id FROM crime_feed
)
