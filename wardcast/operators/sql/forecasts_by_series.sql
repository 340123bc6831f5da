WITH targets AS (
    SELECT model_id, forecast_date, ${document_of(ml_results)} AS results,
           unnest(['THEFT', 'NARCOTICS', 'WEAPONS_VIOLATION']) AS target_name,
           unnest([theft, narcotics, weapons_violation]) AS actual
    FROM forecast_outputs
)
SELECT * EXCLUDE (results), ${number_at(results, '$.predictions.' || target_name)} AS forecast FROM targets
