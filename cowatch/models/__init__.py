"""Models that are trained on ratings or views, saved, and loaded for inference."""
