"""Predict user ratings of businesses with Spark."""

__version__ = "0.1.0"
