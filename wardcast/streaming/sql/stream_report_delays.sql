WITH deliveries AS (
    SELECT DISTINCT delivery_id, published_at::DATE AS publish_date, ${sunday_of(published_at)} AS publish_week,
           ${time_of(date_text)}::DATE AS event_date
    FROM crime_feed
)
SELECT publish_week, count(*) AS n_deliveries,
       count(*) FILTER (event_date IS NULL) AS n_unreadable,
       count(*) FILTER (event_date >= publish_week) AS n_same_week,
       count(*) FILTER (event_date BETWEEN publish_week - 7 AND publish_week - 1) AS n_previous_week,
       count(*) FILTER (event_date < publish_week - 7) AS n_older,
       max(publish_date - event_date)::INT AS max_delay_days
FROM deliveries
GROUP BY publish_week
