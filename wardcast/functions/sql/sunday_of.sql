($1)::DATE - dayofweek($1)::INT
