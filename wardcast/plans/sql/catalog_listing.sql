SELECT model_id, model_handle, train_table_name, task_name,
       ${string_at(metadata, '$.optimization_metric')} AS optimization_metric,
       CASE WHEN json_type(metadata, '$.selected_column_names') = 'ARRAY'
             AND list_has_all(['VARCHAR'], json_type(metadata, '$.selected_column_names[*]'))
            THEN json_extract_string(metadata, '$.selected_column_names[*]') END AS selected_features,
       len(selected_features)::INT AS n_selected,
       model_id = max(model_id) OVER (PARTITION BY train_table_name) AS is_latest
FROM (SELECT *, ${document_of(model_metadata)} AS metadata FROM model_catalog)
