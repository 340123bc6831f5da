SELECT *
FROM ${filter_crimes_to_grid}
WHERE event_year BETWEEN 2014 AND 2019
  AND primary_type IN ('THEFT', 'NARCOTICS', 'WEAPONS VIOLATION')
  AND latitude > 20 AND longitude < -45
