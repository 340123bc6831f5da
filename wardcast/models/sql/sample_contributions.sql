-- What each input of each weekly sample adds to the prediction of the latest linear model.
SELECT *, coalesce(weight * amount, 0) AS added
FROM (SELECT *, ${latest_model_id} AS model_id FROM ${unfolded_inputs(weekly_samples)})
LEFT JOIN ${model_terms} USING (model_id, feature, category)
WHERE model_id IS NOT NULL
