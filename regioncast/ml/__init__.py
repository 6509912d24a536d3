"""Forecasting: a region's daily series regressed on calendar features with MLlib pipelines."""
