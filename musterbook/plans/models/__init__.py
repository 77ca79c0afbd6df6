"""Forecasting, clustering and recommendation models built from historical data."""
