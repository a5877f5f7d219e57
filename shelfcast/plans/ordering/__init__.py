"""Queries that compute today's replenishment orders without a trained model."""
