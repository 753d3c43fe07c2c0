"""Spark jobs that clean, join, analyze and classify electricity-market time series."""
