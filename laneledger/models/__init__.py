"""Statistical models for traffic baselines and anomaly detection."""
