"""Random forest training, persistence and prediction."""
