SELECT request_id, model_id, status, sum(added) FILTER (status = 'ok') AS prediction
FROM ${request_contributions}
GROUP BY ALL
