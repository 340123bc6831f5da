SELECT *, ${sunday_of(event_date)} AS week_start
FROM ${dated_reports}
WHERE event_date BETWEEN DATE '2002-05-05' AND DATE '2023-07-15'
  AND ward <> 0
  AND primary_type IN (SELECT primary_type FROM ${study_types})
