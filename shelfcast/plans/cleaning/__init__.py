"""Queries that clean individual raw sources."""
