"""Models for risk clustering, volatility forecasting and price bar anomaly detection."""
