SELECT ward, count(*) AS n_records, row_number() OVER (ORDER BY count(*) DESC, ward) AS ward_rank
FROM crimes
WHERE ward <> 0
GROUP BY ward
