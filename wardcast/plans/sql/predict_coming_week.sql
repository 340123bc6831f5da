WITH current AS (
    SELECT ward, ${cleaned(primary_type)} AS primary_type, ${time_of(date_text)}::DATE - DATE '2024-01-07' AS days
    FROM ${merge_revised_reports}
), types AS (
    SELECT primary_type FROM current WHERE primary_type IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 12
), cells AS (
    SELECT ward, primary_type, count(*) FILTER (days BETWEEN 0 AND 6) AS n_current,
           n_current - count(*) FILTER (days BETWEEN -7 AND -1) AS n_change
    FROM (SELECT DISTINCT ward FROM current WHERE ward <> 0) CROSS JOIN types LEFT JOIN current USING (ward, primary_type)
    GROUP BY ward, primary_type
), model AS (SELECT model_id, weights FROM model_catalog WHERE weights IS NOT NULL ORDER BY model_id DESC LIMIT 1)
SELECT ward, primary_type, DATE '2024-01-14' AS target_week, model_id, n_change, n_current,
       coalesce(list_sum([entry.weight * CASE entry.feature
           WHEN 'intercept' THEN 1 WHEN 'N_change' THEN n_change WHEN 'N_current' THEN n_current
           WHEN 'Year' THEN (entry.category = '2024')::INT WHEN 'Week' THEN (entry.category = '01')::INT
           WHEN 'Ward' THEN (entry.category = printf('%02d', ward))::INT
           WHEN 'Primary_Type' THEN (entry.category = primary_type)::INT END FOR entry IN weights]), 0) AS n_next_predict
FROM cells CROSS JOIN model
