SELECT model_id, (n_next // 10 * 10)::DOUBLE AS n_next_bin, count(*) AS n_records,
       avg(n_next) AS n_next_mean, stddev_samp(n_next) / sqrt(n_records) AS n_next_sigma,
       avg(prediction) AS prediction_mean, stddev_samp(prediction) / sqrt(n_records) AS prediction_sigma
FROM ${usable_predictions}
WHERE sample_name = 'test'
GROUP BY 1, 2
