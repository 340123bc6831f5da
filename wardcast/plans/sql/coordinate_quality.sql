SELECT count(*) AS n_records,
       count(*) FILTER (latitude > 30 AND longitude < -80) AS n_plausible,
       count(*) FILTER (latitude <= 30 OR longitude >= -80) AS n_implausible,
       n_records - n_plausible - n_implausible AS n_unknown,
       min(event_date) AS first_date, max(event_date) AS last_date, min(ward) AS min_ward, max(ward) AS max_ward
FROM ${kept_reports}
