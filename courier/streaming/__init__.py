"""Structured Streaming versions of the ingest and journal jobs.

Every job checkpoints its progress (source offsets and operator state) in a
folder the caller names, writes through ``foreachBatch`` sinks that key their
output by micro-batch id, and therefore survives stops, restarts and replayed
batches without losing or repeating rows.
"""
