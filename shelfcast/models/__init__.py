"""Demand and stock-out models: inputs, time-based validation, training and scoring."""
