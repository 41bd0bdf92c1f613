"""Models trained on viewing data: clustering, forecasting, recommendations and anomaly detection."""
