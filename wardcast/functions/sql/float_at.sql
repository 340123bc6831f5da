-- A number too large for four bytes becomes infinite.
coalesce(try_cast(${number_at($1, $2)} AS FLOAT), sign(${number_at($1, $2)}) * 'infinity'::FLOAT)
