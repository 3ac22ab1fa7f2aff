"""Models trained on the history: segmentation, propensity, recommendations, forecasting and anomaly detection."""
