WITH crimes AS (SELECT row_number() OVER () AS id_key, * FROM ${loaded_reports}),
weekly AS (SELECT week_date >= DATE '2023-01-20' AS is_valid FROM ${weekly_features}),
daily AS ${build_forecast_sets}
SELECT 'loaded' AS stage_name, count(*) AS n_rows FROM crimes
UNION ALL SELECT 'rejected', count(*) FROM ${csv_reject_report}
UNION ALL SELECT 'filtered', count(*) FROM ${kept_reports}
UNION ALL SELECT 'map_subset', count(*) FROM ${build_map_subset}
UNION ALL SELECT 'train_and_test', count(*) FROM weekly WHERE NOT is_valid
UNION ALL SELECT 'valid', count(*) FROM weekly WHERE is_valid
UNION ALL SELECT 'valid_predict', count(*) FROM weekly WHERE is_valid AND EXISTS (FROM weekly WHERE NOT is_valid)
UNION ALL SELECT 'forecast_train', count(*) FROM daily WHERE sample_name = 'train'
UNION ALL SELECT 'forecast_test', count(*) FROM daily WHERE sample_name = 'test'
