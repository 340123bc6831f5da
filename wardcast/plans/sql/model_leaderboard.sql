SELECT model_id, model_handle, count(*) AS n_records, avg(miss * miss) AS mse,
       avg((n_current - n_next) ** 2) AS persistence_mse, 1 - mse / nullif(persistence_mse, 0) AS skill,
       row_number() OVER (ORDER BY mse, model_id)::INT AS model_rank
FROM ${usable_predictions} LEFT JOIN model_catalog USING (model_id)
WHERE sample_name = 'test'
GROUP BY 1, 2
