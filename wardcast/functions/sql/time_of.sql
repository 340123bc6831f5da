-- The time in the text $1, or null if it is unreadable.
CASE WHEN regexp_full_match($1, '\d{1,2}/\d{1,2}/\d{4} (0?[1-9]|1[0-2]):\d{1,2}:\d{1,2} [AaPp][Mm]')
     THEN try_strptime(upper($1), '%m/%d/%Y %I:%M:%S %p') END
