"""Estimation and forecasting models for the warehouse's time series."""
