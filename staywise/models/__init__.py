"""Models that are trained on the tables with Spark ML, saved, and then loaded for inference."""
