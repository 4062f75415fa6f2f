"""pitwall: Spark jobs that turn landed motorsport-statistics API responses into analysis tables.

The library reads raw API responses (one JSON envelope per row), validates and
flattens them into typed tables, keeps current-state tables up to date, and runs
analytics, audits, streaming and modelling jobs over them -- all as Spark
DataFrame / SQL plans.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
