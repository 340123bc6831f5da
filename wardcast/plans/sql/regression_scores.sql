SELECT model_id, sample_name, count(*) AS n_records,
       if(min(n_next) < max(n_next), 1 - avg(miss * miss) / var_pop(n_next), NULL) AS r2,
       -avg(abs(miss)) AS neg_mae, -avg(miss * miss) AS neg_mse, sqrt(avg(miss * miss)) AS rmse,
       -avg(if(miss = 0, 0, 2 * abs(miss) / (abs(n_next) + abs(prediction)))) AS neg_smape
FROM ${usable_predictions}
GROUP BY 1, 2
