"""Structured Streaming jobs over arriving loan tables.

Every job keeps its progress and state in a checkpoint folder, so a stop and
restart resumes without loss or repeats.  Sinks are either Spark's file sink
(exactly-once through its commit log) or ``foreachBatch`` writers that are
idempotent per batch id: small complete results are overwritten whole,
appended rows land in a folder named by the batch id, and keyed tables are
merged so that a replayed batch changes nothing.
"""
