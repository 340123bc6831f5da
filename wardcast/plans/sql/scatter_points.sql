SELECT model_id, cell_id, n_next::DOUBLE + 0.5 AS x_actual, prediction + 0.5 AS y_predicted,
       x_actual BETWEEN 0.4 AND 700 AND y_predicted BETWEEN 0.4 AND 700 AS is_in_view
FROM ${usable_predictions}
WHERE sample_name = 'test'
