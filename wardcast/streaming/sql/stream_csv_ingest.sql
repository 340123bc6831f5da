SELECT file_name,
       count(*) FILTER (outcome = 'loaded') AS n_loaded,
       count(*) FILTER (outcome NOT IN ('loaded', 'skipped')) AS n_rejected,
       count(*) FILTER (outcome = 'skipped') AS n_skipped
FROM ${split_lines}
GROUP BY file_name
