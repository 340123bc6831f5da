SELECT * REPLACE (${cleaned(primary_type)} AS primary_type),
       ${time_of(date_text)} AS event_time,
       event_time::DATE AS event_date
FROM crimes
