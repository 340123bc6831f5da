WITH declared(column_name, is_required, width) AS (VALUES
    ('crime_id', true, NULL), ('case_number', false, 9), ('date_text', true, 22), ('block_name', true, 38),
    ('iucr', true, 4), ('primary_type', true, 33), ('offence_description', true, 60),
    ('location_description', false, 53), ('arrest', true, 5), ('domestic', true, 5), ('beat', true, NULL),
    ('district', false, NULL), ('ward', false, NULL), ('community_area', false, NULL), ('fbi_code', true, 3),
    ('x_coordinate', false, NULL), ('y_coordinate', false, NULL), ('crime_year', true, NULL),
    ('updated_on', true, 22), ('latitude', false, NULL), ('longitude', false, NULL), ('location_text', false, 29)
),
cells AS (FROM (SELECT COLUMNS(*)::VARCHAR FROM crime_feed) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*)))
SELECT column_name, is_required,
       count(cells.column_name) - count(value) AS n_null,
       if(width IS NULL, NULL, count(*) FILTER (trim(value, ' ') = '')) AS n_blank,
       if(width IS NULL, NULL, count(*) FILTER (length(value) > width)) AS n_too_long,
       if(width IS NULL, NULL, max(length(value))::INT) AS max_length,
       NOT (is_required AND n_null > 0 OR coalesce(n_too_long, 0) > 0) AS passes
FROM declared LEFT JOIN cells USING (column_name)
GROUP BY declared.column_name, is_required, width
