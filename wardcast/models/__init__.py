"""Training, persistence, inference and explainability for regressors and forecasters."""
