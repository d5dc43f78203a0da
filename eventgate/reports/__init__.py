"""Batch reports over events. Each takes DataFrames and returns a DataFrame."""
