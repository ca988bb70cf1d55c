"""Model training, hyperparameter search, scoring and the model registry."""
