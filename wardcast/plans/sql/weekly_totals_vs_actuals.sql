SELECT model_id, week_date + 7 AS target_week, primary_type, count(DISTINCT ward_text) AS n_wards,
       sum(n_next)::BIGINT AS actual_total, sum(prediction) AS predicted_total,
       abs(actual_total - predicted_total) / abs(actual_total + 0.5) AS fractional_error
FROM (SELECT DISTINCT * FROM ${usable_predictions})
WHERE sample_name IN ('test', 'valid')
GROUP BY 1, 2, 3
