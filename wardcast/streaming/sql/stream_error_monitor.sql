SELECT model_id, date_trunc('quarter', week_date)::DATE AS quarter_start,
       count(miss) AS n_scored, count(*) - count(miss) AS n_unusable,
       avg(miss) AS bias, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM (SELECT *, if(isfinite(prediction), prediction - n_next, NULL) AS miss FROM weekly_predictions)
WHERE sample_name IN ('test', 'valid')
GROUP BY ALL
