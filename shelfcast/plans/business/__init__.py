"""Queries on revenue, segments, lost sales and KPIs."""
