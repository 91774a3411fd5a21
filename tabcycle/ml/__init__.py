"""Model training, persistence and inference on top of Spark MLlib."""
