-- Every export line with its fields, empty ones null, and what a load does with it.
WITH trimmed AS (SELECT *, regexp_replace(line_text, '\r\z', '') AS body FROM crime_lines),
split AS (
    SELECT *, [nullif(if(raw LIKE '"%"', replace(raw[2:-2], '""', '"'), raw), '')
               FOR raw IN regexp_extract_all(body || ',', '((?:"[^"]*"|[^",])*),', 1)] AS fields
    FROM trimmed
)
SELECT *, CASE
    WHEN line_no = 1 OR body = '' THEN 'skipped'
    WHEN len(string_split(body, '"')) % 2 = 0 THEN 'quotes'
    WHEN len(fields) <> 22 THEN 'field_count'
    WHEN list_count(list_select(fields, [1, 3, 4, 5, 6, 7, 9, 10, 11, 15, 18, 19])) < 12 THEN 'required_empty'
    WHEN ${digits_as(fields[1], BIGINT)} IS NULL
      OR ${digits_as(fields[11], INT)} IS NULL
      OR ${digits_as(fields[18], INT)} IS NULL THEN 'required_number'
    ELSE 'loaded' END AS outcome
FROM split
