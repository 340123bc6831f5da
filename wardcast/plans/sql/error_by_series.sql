SELECT model_id, ward_text, primary_type, count(*) AS n_records, avg(n_next) AS mean_actual, avg(miss) AS bias,
       avg(abs(miss)) AS mae, avg(fractional_error) AS mean_fractional_error,
       avg(abs(n_next - n_current)) AS persistence_mae
FROM ${usable_predictions}
WHERE sample_name IN ('test', 'valid')
GROUP BY ALL
