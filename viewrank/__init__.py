"""Hourly page-view rankings on Spark.

Reads hourly dumps of per-page view counts, removes pages on an exclusion
list, keeps the most viewed pages of every site and hour, and writes sorted,
compressed reports partitioned by hour.  A backfill of any range of hours is
one DataFrame plan; hours already written are skipped.
"""
