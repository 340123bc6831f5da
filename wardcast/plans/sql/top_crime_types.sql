SELECT *, row_number() OVER (ORDER BY n_records DESC, primary_type)::INT AS type_rank,
       n_records / (SELECT count(*) FROM crimes) AS share_of_rows
FROM ${study_types}
