WITH contributions AS ${sample_contributions},
usual AS (SELECT feature, avg(added) AS usually_added FROM contributions WHERE sample_name = 'train' GROUP BY 1),
means AS (
    SELECT feature, avg(added - usually_added) AS mean_shapley, avg(abs(added - usually_added)) AS mean_abs_shapley
    FROM contributions JOIN usual USING (feature)
    WHERE sample_name = 'test'
    GROUP BY 1
),
features AS (
    SELECT unnest(['N_change', 'N_current', 'Year', 'Week', 'Ward', 'Primary_Type']) AS feature,
           ${latest_model_id} AS model_id, (SELECT sum(usually_added) FROM usual) AS base_value
)
SELECT * FROM features LEFT JOIN means USING (feature) WHERE model_id IS NOT NULL
