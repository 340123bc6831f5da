SELECT line_id, file_name, line_no, outcome AS reason, line_text
FROM ${split_lines}
WHERE outcome NOT IN ('skipped', 'loaded')
