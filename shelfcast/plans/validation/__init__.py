"""Queries for time-based splits, model inputs and evaluation of baseline forecasts and scores."""
