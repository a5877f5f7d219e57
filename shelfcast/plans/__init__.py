"""Predefined queries: each takes a SparkSession and a raw data folder and returns a DataFrame.

A query reads only the sources it needs and shares no state with earlier calls. If it runs a job,
the output tables are written to scratch storage; use ``shelfcast.jobs`` for permanent output.

The ``.sql`` files alongside the queries define the same results in DuckDB SQL. The library never
runs them; they are independent reference implementations used to test the queries.
"""
