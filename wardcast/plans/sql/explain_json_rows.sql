WITH train AS (FROM weekly_samples WHERE sample_name = 'train'),
amounts AS (SELECT feature, category, sum(amount) AS amount FROM ${unfolded_inputs(train)} GROUP BY ALL),
usual AS (
    SELECT model_id, feature, sum(weight * amount) AS total
    FROM ${model_terms} JOIN amounts USING (feature, category)
    GROUP BY ALL
)
SELECT request_id, feature, model_id,
       added - coalesce(total, 0) / (SELECT nullif(count(*), 0) FROM train) AS attribution
FROM ${request_contributions} LEFT JOIN usual USING (model_id, feature)
WHERE status = 'ok' AND feature <> 'intercept'
