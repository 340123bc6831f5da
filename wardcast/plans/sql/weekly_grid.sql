SELECT min(grid_id) AS grid_id, min(event_date) AS week_date, year(week_date)::INT AS week_year,
       yearweek % 100 AS week_number, yearweek, ward, primary_type
FROM (SELECT *, ${yearweek_of(event_date)} AS yearweek FROM ${daily_grid})
GROUP BY yearweek, ward, primary_type
