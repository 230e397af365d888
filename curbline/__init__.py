"""Curbline standardizes car-service pickup feeds into a single table with Spark."""

__version__ = "0.1.0"
