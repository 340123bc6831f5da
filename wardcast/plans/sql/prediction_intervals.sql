WITH usable AS (SELECT *, sqrt(1 + abs(prediction)) AS spread FROM weekly_predictions WHERE isfinite(prediction)),
sizes AS (
    SELECT model_id, count(*) AS n, list_sort(list(abs(n_next - prediction) / spread))[(9 * (n + 1) + 9) // 10] AS q
    FROM usable WHERE sample_name = 'test' GROUP BY model_id
)
SELECT model_id, cell_id, n_next, prediction, coalesce(n, 0) AS n_calibration,
       if(q IS NULL, NULL, greatest(prediction - q * spread, 0)) AS lower_bound,
       if(q IS NULL, NULL, greatest(prediction + q * spread, 0)) AS upper_bound
FROM usable LEFT JOIN sizes USING (model_id)
WHERE sample_name = 'valid'
