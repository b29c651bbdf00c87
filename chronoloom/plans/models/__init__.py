"""Forecasting and prediction models trained on historical warehouse data. No model uses data after its cutoff."""
