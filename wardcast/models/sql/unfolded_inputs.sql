-- Each row of the table $1 once per model input, with the amount that multiplies the input's weight.
SELECT *,
       unnest(['intercept', 'N_change', 'N_current', 'Year', 'Week', 'Ward', 'Primary_Type']) AS feature,
       unnest(['', '', '', year_text, week_text, ward_text, primary_type]) AS category,
       unnest([1, n_change, n_current, 1, 1, 1, 1]) AS amount
FROM $1
