"""Retail demand forecasting and replenishment on Apache Spark."""

__version__ = "0.1.0"
