"""Feature engineering and models trained on flights and tracks."""
