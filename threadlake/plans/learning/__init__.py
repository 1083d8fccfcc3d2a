"""Model training, inference and evaluation."""
