WITH dated AS ${dated_reports},
in_span AS (FROM dated WHERE event_date BETWEEN DATE '2002-05-05' AND DATE '2023-07-15'),
stages(stage_no, stage_name, n_records) AS (
    SELECT 1, 'loaded', count(*) FROM dated
    UNION ALL SELECT 2, 'readable', count(event_date) FROM dated
    UNION ALL SELECT 3, 'in_span', count(*) FROM in_span
    UNION ALL SELECT 4, 'has_ward', count(*) FROM in_span WHERE ward <> 0
    UNION ALL SELECT 5, 'top_type', count(*) FROM ${kept_reports}
    UNION ALL SELECT 6, 'map_scope', count(*) FROM ${kept_reports}
        WHERE year(event_date) BETWEEN 2014 AND 2019 AND primary_type IN ('THEFT', 'NARCOTICS', 'WEAPONS VIOLATION')
    UNION ALL SELECT 7, 'located', count(*) FROM ${build_map_subset}
)
SELECT *, coalesce(lag(n_records) OVER in_order - n_records, 0) AS n_dropped,
       n_records / nullif(first_value(n_records) OVER in_order, 0) AS share_of_loaded
FROM stages
WINDOW in_order AS (ORDER BY stage_no)
