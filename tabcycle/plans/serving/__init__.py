"""Model serving jobs for prediction requests, inference logs and process metrics."""
