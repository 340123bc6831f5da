SELECT event_date,
       count(*) FILTER (primary_type = 'THEFT') AS theft,
       count(*) FILTER (primary_type = 'NARCOTICS') AS narcotics,
       count(*) FILTER (primary_type = 'WEAPONS VIOLATION') AS weapons_violation
FROM ${last_deliveries}
WHERE latitude > 20 AND longitude < -45
GROUP BY event_date
HAVING theft > 0 AND narcotics > 0 AND weapons_violation > 0
