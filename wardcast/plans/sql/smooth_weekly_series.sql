WITH series AS (
    SELECT ward, primary_type, list({'level': n_current::DOUBLE, 'sse': 0::DOUBLE} ORDER BY week_date) AS weeks
    FROM ${weekly_cells}
    GROUP BY ALL
),
fits AS (
    SELECT *, list_reduce(weeks, lambda fit, week: {
                  'level': fit.level + alpha * (week.level - fit.level),
                  'sse': fit.sse + (week.level - fit.level) * (week.level - fit.level)}) AS fitted
    FROM (SELECT *, unnest([0.02, 0.05, 0.1, 0.2, 0.3]::DOUBLE[]) AS alpha FROM series)
)
SELECT ward, primary_type, alpha, fitted.sse AS sse, fitted.level AS forecast
FROM fits
QUALIFY row_number() OVER (PARTITION BY ward, primary_type ORDER BY sse, alpha) = 1
