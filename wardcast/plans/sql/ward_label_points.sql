SELECT ward, count(*) AS n_records, median(delta_longitude) / 2 AS label_x, median(delta_latitude) AS label_y
FROM ${centred_coordinates}
GROUP BY ward
