"""Structured Streaming jobs that keep reports and replicas current as rows arrive.

Each job is a keyed streaming aggregation in ``update`` mode whose state lives
in the checkpoint. Every micro-batch's changed keys are merged into a Parquet
table that holds one row for each key. Replaying a batch after a failure
replaces rows by identical ones, so restarts neither lose nor double-count
anything, and the aggregates (min, max, counts of distinct keys) make the
result independent of arrival order.

For large state, run the session with the RocksDB state store provider.
"""
