SELECT event_date, year_text, week_text, weekday_text,
       max(n_records) FILTER (primary_type = 'THEFT') AS theft,
       max(n_records) FILTER (primary_type = 'NARCOTICS') AS narcotics,
       max(n_records) FILTER (primary_type = 'WEAPONS VIOLATION') AS weapons_violation,
       if(event_date <= DATE '2018-10-15', 'train', 'test') AS sample_name
FROM ${daily_type_counts}
GROUP BY ALL
HAVING count(*) = 3
