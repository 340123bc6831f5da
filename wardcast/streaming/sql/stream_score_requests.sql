SELECT received_at::DATE AS request_date, count(*) AS n_requests, count(*) FILTER (status = 'ok') AS n_scored,
       avg(prediction) AS mean_prediction
FROM (SELECT DISTINCT request_id, received_at FROM prediction_requests) JOIN ${predict_json_rows} USING (request_id)
GROUP BY 1
