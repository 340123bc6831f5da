strftime(${sunday_of($1)}, '%Y%U')::INT
