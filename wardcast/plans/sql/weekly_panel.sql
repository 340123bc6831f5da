SELECT ${yearweek_of(week_date)} AS yearweek, printf('%02d', ward) AS ward_text, primary_type, week_date,
       year(week_date)::VARCHAR AS year_text, ${week_text_of(week_date)} AS week_text, n_current
FROM ${weekly_cells}
