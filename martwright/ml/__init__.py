"""Forecasting, risk scoring, segmentation and recommendation models, trained only on historical data."""
