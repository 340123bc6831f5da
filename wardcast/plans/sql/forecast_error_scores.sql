SELECT model_id, target_name, count(forecast) AS n_scored, count(*) - count(forecast) AS n_missing,
       avg(abs(actual - forecast) / (actual + 0.5)) AS mean_fractional_error,
       -avg(if(actual = forecast, 0, 2 * abs(actual - forecast) / (abs(actual) + abs(forecast)))) AS neg_smape,
       -avg((actual - forecast) ** 2) AS neg_mse
FROM ${forecasts_by_series}
GROUP BY ALL
