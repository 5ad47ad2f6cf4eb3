"""Batch and streaming analytics over taxi trip records, built on Spark DataFrames.

The package turns landed monthly trip files and a zone lookup into reports
(long trips, fares and revenue per zone and borough, tips per day), data
quality audits, and published Parquet/CSV outputs.  Every job is a Spark
plan: filters and projections reach the Parquet scan, aggregates run as
partial/final hash aggregates, and lookups are joined either after the trip
side has been reduced to one row per zone id, or through a broadcast whose
size is checked first.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "session"]
