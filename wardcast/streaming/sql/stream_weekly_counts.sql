SELECT ${sunday_of(event_date)} AS week_start, ward, primary_type, count(*) AS n_current
FROM ${last_deliveries}
GROUP BY ALL
