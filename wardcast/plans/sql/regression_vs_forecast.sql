WITH regression AS (
    SELECT ${sunday_of(week_date + 7)} AS week_start, primary_type,
           count(*) AS n_regression, avg(abs(miss) / (n_next + 0.5)) AS regression_error
    FROM ${usable_predictions}
    WHERE sample_name IN ('test', 'valid')
    GROUP BY 1, 2
),
forecasting AS (
    SELECT ${sunday_of(forecast_date)} AS week_start, replace(target_name, '_', ' ') AS primary_type,
           count(*) AS n_forecast, avg(abs(actual - forecast) / (actual + 0.5)) AS forecast_error
    FROM ${forecasts_by_series}
    WHERE forecast IS NOT NULL
    GROUP BY 1, 2
)
SELECT * FROM regression JOIN forecasting USING (week_start, primary_type)
