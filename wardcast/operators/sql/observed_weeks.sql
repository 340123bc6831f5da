SELECT ${sunday_of(event_date)} AS week_start, min(event_date) AS week_date FROM ${observed_days} GROUP BY 1
