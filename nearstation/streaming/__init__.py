"""Structured Streaming jobs: current daily table, station verdicts and search answers.

Each stream reads new Parquet files from a landing folder and applies every
micro-batch with ``foreachBatch``. Writes are keyed by the micro-batch
epoch and replace only that epoch's partition, so when a restarted query
re-runs an epoch from its checkpoint, nothing is lost or applied twice.
"""
