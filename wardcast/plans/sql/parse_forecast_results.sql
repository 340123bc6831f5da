SELECT model_id, forecast_date, year_text, week_text, weekday_text,
       theft, ${float_at(results, '$.predictions.THEFT')} AS theft_predict,
       narcotics, ${float_at(results, '$.predictions.NARCOTICS')} AS narcotics_predict,
       weapons_violation, ${float_at(results, '$.predictions.WEAPONS_VIOLATION')} AS weapons_violation_predict
FROM (SELECT *, ${document_of(ml_results)} AS results FROM forecast_outputs)
