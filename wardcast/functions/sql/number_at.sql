CASE WHEN json_type($1, $2) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract_string($1, $2)::DOUBLE END
