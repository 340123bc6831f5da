WITH located AS (
    SELECT id_key, coalesce(ward, 0) AS ward,
           (longitude::DECIMAL(38, 9) * 1000000000)::HUGEINT AS x, (latitude::DECIMAL(38, 9) * 2000000000)::HUGEINT AS y
    FROM crimes WHERE latitude > 30 AND longitude < -80
), nearest AS (
    SELECT a.id_key,
           min({'squared': (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y), 'id': b.id_key, 'ward': b.ward}) AS best
    FROM located AS a, located AS b WHERE a.ward = 0 AND b.ward <> 0 GROUP BY a.id_key
)
SELECT id_key, best.id AS donor_id_key, best.ward AS recovered_ward, sqrt(best.squared::DOUBLE) / 2e9 AS distance
FROM crimes LEFT JOIN nearest USING (id_key)
WHERE coalesce(ward, 0) = 0
