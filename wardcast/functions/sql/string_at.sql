CASE WHEN json_type($1, $2) = 'VARCHAR' THEN json_extract_string($1, $2) END
