SELECT model_id, model_handle, train_table_name
FROM model_catalog
WHERE model_id > (SELECT min(model_id) FROM model_catalog)
