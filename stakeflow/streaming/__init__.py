"""Structured Streaming wrappers around the batch operators.

Every live job is a ``foreachBatch`` over a stream of log records.  State
(the input tables with the changes applied, and the derived outputs) is kept
as Parquet versions in folders named by batch id: a batch reads the newest
completed version from an earlier batch and writes its own folder, so a
replayed batch rewrites the same folder and the job is idempotent.
"""
