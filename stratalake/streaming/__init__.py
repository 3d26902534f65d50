"""Structured Streaming versions of the incremental jobs.

Every query keeps its progress in a checkpoint folder and writes through an
idempotent sink (the file sink, or ``foreachBatch`` writes keyed by batch
id), so a restart after a stop neither loses nor repeats rows.
"""
