"""snaplake: daily game-statistics snapshots on Spark.

The library turns stored statistics pages, collector records, staged CSV
files and catalog documents into a date-partitioned metrics table, keeps
that table up to date with keyed upserts (batch and streaming), and
reports on it. Every function takes and returns DataFrames, so steps
compose with ``DataFrame.transform``.
"""

__all__ = ["schema", "session"]
