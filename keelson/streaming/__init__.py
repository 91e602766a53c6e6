"""Structured Streaming versions of the corpus and gateway jobs.

Each function takes a streaming DataFrame built by the caller (any source: files, Kafka, ...),
starts one query with its own checkpoint folder and returns the ``StreamingQuery``. Results are
written per micro-batch into ``<table>/batch_id=<n>``, overwriting that folder, so a batch that
is replayed after a crash or restart replaces its own output instead of adding to it. Companion
readers turn the stored table into the current result.
"""
