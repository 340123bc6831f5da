WITH figures AS (
    SELECT (SELECT count(*) FROM ${observed_weeks}) AS n_weeks,
           (SELECT count(*) FROM ${real_wards}) AS n_wards,
           (SELECT count(*) FROM ${study_types}) AS n_types,
           count(*) AS n_cells,
           count(*) FILTER (n_current = 0) AS n_zero_cells,
           coalesce(sum(n_current), 0)::BIGINT AS panel_total,
           (SELECT count(*) FROM ${kept_reports}) AS n_kept,
           count(n_previous + n_next) AS n_inner_cells,
           coalesce(sum(n_current) FILTER (n_previous + n_next IS NOT NULL), 0)::BIGINT AS inner_total
    FROM ${weekly_cells}
)
SELECT *, n_cells = n_weeks * n_wards * n_types AND panel_total = n_kept AS is_balanced FROM figures
