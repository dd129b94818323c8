"""Structured Streaming jobs over delivered survey files.

Every job keeps its progress in a checkpoint folder, so it can be stopped
and restarted (or re-run with ``availableNow``) without losing or repeating
input. Sinks are either Spark's exactly-once file sink or ``foreachBatch``
writers that write one folder per micro-batch id, which makes a replayed
batch overwrite its own output instead of adding to it.
"""
