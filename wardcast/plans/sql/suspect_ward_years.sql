SELECT ward, year(event_date)::INT AS event_year, count(*) AS n_records,
       count(*) FILTER (crime_year <> year(event_date)) AS n_year_mismatch
FROM ${dated_reports}
WHERE ward IN (0, 28)
GROUP BY 1, 2
