SELECT row_id, model_id, sample_name, week_date, year_text, week_text, ward_text, primary_type,
       n_change, n_current, n_next, sum(added) AS n_next_predict
FROM ${sample_contributions}
WHERE sample_name IN ('test', 'valid')
GROUP BY ALL
