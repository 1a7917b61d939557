"""Metric, analytics and data-quality operators: DataFrames in, DataFrame out."""
