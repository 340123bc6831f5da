SELECT model_id,
       count(*) FILTER (sample_name = 'train') AS n_train,
       count(*) FILTER (sample_name = 'test') AS n_test,
       avg(abs(miss)) FILTER (sample_name = 'train') AS train_mae,
       avg(abs(miss)) FILTER (sample_name = 'test') AS test_mae,
       sqrt(avg(miss * miss) FILTER (sample_name = 'train')) AS train_rmse,
       sqrt(avg(miss * miss) FILTER (sample_name = 'test')) AS test_rmse,
       test_rmse / nullif(train_rmse, 0) AS rmse_ratio
FROM ${usable_predictions}
WHERE sample_name IN ('train', 'test')
GROUP BY 1
