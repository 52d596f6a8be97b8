"""Loading and analysing open public-health statistics with PySpark.

Paged JSON feeds of weekly deaths, chronic-disease indicators and vaccination
counters are landed, typed into run-partitioned Parquet tables with per-record
and per-batch failure rules, audited per fetch, and reported on with plain
DataFrame functions.  See :mod:`vitalframe.jobs` for the runnable entry points.
"""
