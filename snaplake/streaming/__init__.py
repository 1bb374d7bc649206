"""Structured Streaming jobs: incremental page ingest, latest snapshots, record ingest, hourly screen counts.

Each job reads a folder of Parquet files as a stream with a declared
schema, keeps its progress in a checkpoint folder, and writes through
``foreachBatch`` with writes that are idempotent per micro-batch, so a
replayed batch after a restart has no double effect.
"""
