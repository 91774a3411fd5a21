"""Price prediction and drift-triggered retraining pipelines for house listings."""
