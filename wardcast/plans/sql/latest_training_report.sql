WITH latest AS (
    SELECT model_id, train_table_name, json_extract(${document_of(model_metadata)}, '$.trials[*]') AS trials
    FROM model_catalog
    QUALIFY model_id = max(model_id) OVER (PARTITION BY train_table_name)
),
tried AS (
    SELECT model_id, trial_no, train_table_name,
           ${string_at(trial, '$.algorithm')} AS algorithm,
           ${number_at(trial, '$.score')} AS score,
           ${number_at(trial, '$.seconds')} AS seconds
    FROM (SELECT *, unnest(trials) AS trial, generate_subscripts(trials, 1)::INT AS trial_no FROM latest)
)
SELECT *, score IS NOT NULL
          AND row_number() OVER (PARTITION BY model_id ORDER BY score DESC NULLS LAST, trial_no) = 1 AS is_best
FROM tried
