SELECT ward, unnest((SELECT list(primary_type) FROM ${study_types})) AS primary_type FROM ${real_wards}
