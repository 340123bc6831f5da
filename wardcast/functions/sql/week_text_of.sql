strftime(${sunday_of($1)}, '%U')
