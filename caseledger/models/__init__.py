"""Curve fitting, forecasting and location clustering."""
