"""Structured Streaming jobs: continuous ingest and running reports.

Sources are landing folders read with the file stream source; a table's
files are selected with ``pathGlobFilter``.  Sinks use ``foreachBatch`` and
write only replaceable partitions, so a micro-batch replayed after a failure
overwrites its own output: together with the checkpoint this gives each
batch an exactly-once effect.
"""
