-- The entries of the catalog's linear models. The intercept and the numbers get the blank category.
SELECT model_id, feature, if(feature IN ('intercept', 'N_change', 'N_current'), '', category) AS category,
       sum(weight) AS weight
FROM (SELECT model_id, unnest(weights, recursive := true) FROM model_catalog)
GROUP BY 1, 2, 3
