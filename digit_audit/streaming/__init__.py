"""Streaming and incremental jobs.

All jobs read landed files with Structured Streaming's file source and
write through ``foreachBatch``.  Each batch's output is written to a folder
named by its batch id (overwritten on retry), or merged with an idempotent
rule, so a batch replayed after a failure changes nothing.  Checkpoints
live under the session's shared checkpoint folder, so a restarted query
resumes from saved offsets and state.
"""
