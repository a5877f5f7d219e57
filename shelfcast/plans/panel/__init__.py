"""Queries that build and audit the daily store-by-product panel."""
