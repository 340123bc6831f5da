SELECT sample_name, count(*) AS n_records, count(*) / sum(count(*)) OVER () AS share_of_rows,
       min(week_date) AS first_date, max(week_date) AS last_date,
       count(*) FILTER ((sample_name = 'valid') = (week_date < DATE '2023-01-20')) AS n_misplaced,
       count(*) FILTER (n_in_cell > 1) AS n_repeated_cells,
       avg(n_next) AS n_next_mean, max(abs(n_next_noisy - n_next)) AS max_noise
FROM (SELECT *, count(*) OVER (PARTITION BY week_date, ward_text, primary_type) AS n_in_cell FROM weekly_samples)
GROUP BY sample_name
