SELECT max(model_id) FROM model_catalog WHERE weights IS NOT NULL
