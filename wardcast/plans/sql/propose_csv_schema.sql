WITH titles AS (
    SELECT unnest(range(1, 23))::INT AS field_no, unnest(fields[:22]) AS title
    FROM (SELECT arg_min(fields, line_id) AS fields FROM ${split_lines} WHERE line_no = 1)
),
cells AS (
    SELECT unnest(range(1, 23))::INT AS field_no, unnest([coalesce(field, '') FOR field IN fields]) AS value
    FROM ${split_lines}
    WHERE outcome NOT IN ('skipped', 'quotes', 'field_count') AND fields[1] IS DISTINCT FROM 'ID'
)
SELECT field_no, replace(title, ' ', '_') AS column_name,
       count(*) FILTER (value = '') AS n_empty,
       count(*) FILTER (regexp_full_match(value, '-?[0-9]{1,18}')) AS n_integer,
       count(*) FILTER (regexp_full_match(value, '-?[0-9]{1,18}\.[0-9]+')) AS n_decimal,
       count(value) - n_empty - n_integer - n_decimal AS n_other,
       coalesce(max(length(value)), 0)::INT AS max_length,
       CASE WHEN n_other > 0 OR n_empty = count(value) THEN 'string'
            WHEN n_decimal > 0 THEN 'decimal' ELSE 'bigint' END AS proposed_type,
       n_empty > 0 AS is_nullable
FROM titles LEFT JOIN cells USING (field_no)
GROUP BY field_no, title
