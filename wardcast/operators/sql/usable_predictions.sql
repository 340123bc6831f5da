SELECT *, prediction - n_next AS miss, abs(n_next - prediction) / abs(n_next + 0.5) AS fractional_error
FROM weekly_predictions
WHERE isfinite(prediction)
