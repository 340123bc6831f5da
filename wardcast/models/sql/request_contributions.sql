-- What each input of each request adds to the prediction of the model that it names.
WITH requests AS (
    SELECT request_id, received_at, model_id,
           ${number_at(doc, '$.N_change')} AS n_change,
           ${number_at(doc, '$.N_current')} AS n_current,
           ${string_at(doc, '$.Year')} AS year_text,
           ${string_at(doc, '$.Week')} AS week_text,
           ${string_at(doc, '$.Ward')} AS ward_text,
           ${string_at(doc, '$.Primary_Type')} AS primary_type,
           CASE WHEN model_id IS NULL THEN 'unknown_model'
                WHEN weights IS NULL THEN 'no_weights'
                WHEN n_change IS NULL OR n_current IS NULL THEN 'bad_input'
                ELSE 'ok' END AS status
    FROM (SELECT DISTINCT *, ${document_of(row_input)} AS doc FROM prediction_requests)
    LEFT JOIN model_catalog USING (model_handle)
)
SELECT *, coalesce(weight * amount, 0) AS added
FROM ${unfolded_inputs(requests)} LEFT JOIN ${model_terms} USING (model_id, feature, category)
