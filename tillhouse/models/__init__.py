"""Forecasting, scoring and recommendation models trained on current sales."""
