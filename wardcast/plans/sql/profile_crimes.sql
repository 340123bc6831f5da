SELECT 'all' AS dimension, 1 AS row_no, NULL::VARCHAR AS dimension_value, count(*) AS n_records FROM crimes
UNION ALL
SELECT 'year', row_number() OVER (ORDER BY crime_year NULLS FIRST)::INT, crime_year::VARCHAR, count(*)
FROM crimes GROUP BY crime_year
UNION ALL
SELECT 'ward', row_number() OVER (ORDER BY ward NULLS FIRST)::INT, ward::VARCHAR, count(*)
FROM crimes GROUP BY ward
UNION ALL
SELECT 'type', row_number() OVER (ORDER BY count(*) DESC, primary_type)::INT, primary_type, count(*)
FROM ${dated_reports} GROUP BY primary_type
