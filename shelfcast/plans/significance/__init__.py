"""Queries that test hypotheses about daily sales."""
