SELECT id_key, ward,
       latitude::DOUBLE - median(latitude::DOUBLE) OVER () AS delta_latitude,
       longitude::DOUBLE - median(longitude::DOUBLE) OVER () AS delta_longitude
FROM ${kept_reports}
