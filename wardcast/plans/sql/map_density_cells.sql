SELECT event_year, primary_type, floor(latitude * 100)::INT AS lat_cell, floor(longitude * 100)::INT AS lon_cell,
       count(*) AS n_records, count(DISTINCT ward) AS n_wards
FROM ${build_map_subset}
GROUP BY ALL
