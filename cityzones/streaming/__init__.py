"""Structured Streaming versions of the incremental jobs.

Aggregations run in update mode with an event-time watermark, so their state is dropped once
late rows can no longer arrive. Each micro-batch's updated rows are written by ``foreachBatch``
to a folder named after the batch id, in overwrite mode: a batch replayed after a restart
replaces its own output, so nothing is lost or counted twice. The current result is the latest
version of every key across batches.
"""
