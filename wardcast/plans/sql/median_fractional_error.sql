SELECT model_id, count(*) AS n_records,
       list(fractional_error ORDER BY fractional_error)[(n_records + 1) // 2] AS lower_median,
       median(fractional_error) AS interpolated_median
FROM ${usable_predictions}
WHERE sample_name = 'test'
GROUP BY 1
