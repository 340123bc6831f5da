SELECT model_id, n_next_bin, n_records, prediction_mean - n_next_mean AS residual,
       sqrt(prediction_sigma ** 2 + n_next_sigma ** 2) AS residual_sigma
FROM ${prediction_calibration_report}
WHERE n_records > 1
