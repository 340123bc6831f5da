WITH RECURSIVE terms AS (FROM ${model_terms} WHERE model_id = ${latest_model_id}),
latest AS (
    FROM weekly_samples
    WHERE ${latest_model_id} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ward_text, primary_type ORDER BY week_date DESC, row_id DESC) = 1
),
steps(ward_text, primary_type, step_no, target_week, year_text, week_text, n_before, forecast) AS (
    SELECT ward_text, primary_type, 0, week_date, year_text, week_text, n_current::DOUBLE - n_change, n_current::DOUBLE
    FROM latest
    UNION ALL
    SELECT ward_text, primary_type, step_no + 1, target_week + 7,
           year(target_week + 7)::VARCHAR, ${week_text_of(target_week + 7)}, forecast,
           (SELECT greatest(0, sum(weight * CASE feature
                       WHEN 'intercept' THEN 1
                       WHEN 'N_change' THEN forecast - n_before
                       WHEN 'N_current' THEN forecast
                       WHEN 'Year' THEN (category = year_text)::INT
                       WHEN 'Week' THEN (category = week_text)::INT
                       WHEN 'Ward' THEN (category = ward_text)::INT
                       WHEN 'Primary_Type' THEN (category = primary_type)::INT END))
            FROM terms)
    FROM steps
    WHERE step_no < 8
)
SELECT ward_text, primary_type, step_no, target_week, forecast FROM steps WHERE step_no > 0
