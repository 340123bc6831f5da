-- Each report as its last delivery has it, provided that it counts anywhere.
SELECT *
FROM (
    SELECT ${time_of(date_text)}::DATE AS event_date, ward, ${cleaned(primary_type)} AS primary_type,
           latitude, longitude
    FROM crime_feed
    QUALIFY row_number() OVER (PARTITION BY crime_id ORDER BY delivery_id DESC) = 1
)
WHERE event_date IS NOT NULL AND ward <> 0 AND primary_type IS NOT NULL
