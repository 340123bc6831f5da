WITH features AS (
    SELECT model_id, ${document_of(model_explanation)} AS explanation,
           unnest(['Ward', 'Week', 'Year', 'Primary_Type', 'N_change', 'N_current']) AS feature
    FROM model_catalog
)
SELECT model_id, feature, ${float_at(explanation, '$.permutation_importance.' || feature)} AS score,
       row_number() OVER (PARTITION BY model_id ORDER BY score DESC NULLS LAST, feature)::INT AS feature_rank
FROM features
WHERE json_type(explanation, '$.permutation_importance') = 'OBJECT'
