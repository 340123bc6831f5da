-- The rows of the loaded table without their key, whose values are open.
SELECT ${digits_as(fields[1], BIGINT)} AS crime_id,
       fields[2] AS case_number, fields[3] AS date_text, fields[4] AS block_name, fields[5] AS iucr,
       fields[6] AS primary_type, fields[7] AS offence_description, fields[8] AS location_description,
       fields[9] AS arrest, fields[10] AS domestic,
       ${digits_as(fields[11], INT)} AS beat,
       ${digits_as(fields[12], INT)} AS district,
       ${digits_as(fields[13], INT)} AS ward,
       ${digits_as(fields[14], INT)} AS community_area,
       fields[15] AS fbi_code,
       ${digits_as(fields[16], BIGINT)} AS x_coordinate,
       ${digits_as(fields[17], BIGINT)} AS y_coordinate,
       ${digits_as(fields[18], INT)} AS crime_year,
       fields[19] AS updated_on,
       ${degrees_of(fields[20])} AS latitude,
       ${degrees_of(fields[21])} AS longitude,
       fields[22] AS location_text
FROM ${split_lines}
WHERE outcome = 'loaded'
