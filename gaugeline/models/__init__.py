"""Statistical models fitted to the readings: forecasts, peer groups and fault detectors."""
