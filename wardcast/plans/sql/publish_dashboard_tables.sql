SELECT 'test_predict' AS dataset_name, count(*) AS n_rows FROM ${usable_predictions} WHERE sample_name = 'test'
UNION ALL SELECT 'valid_predict', count(*) FROM ${usable_predictions} WHERE sample_name = 'valid'
UNION ALL SELECT 'feature_importance', count(*) FROM ${importance_long}
UNION ALL SELECT 'crime_map', count(*) FROM ${build_map_subset}
