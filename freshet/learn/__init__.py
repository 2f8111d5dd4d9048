"""MLlib training, tuning and model versioning."""
