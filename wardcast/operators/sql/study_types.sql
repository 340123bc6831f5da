SELECT ${cleaned(primary_type)} AS primary_type, count(*) AS n_records
FROM crimes
GROUP BY 1
ORDER BY 2 DESC, 1
LIMIT 12
