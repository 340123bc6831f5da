upper(trim($1, ' '))
