"""Structured Streaming versions of the core features.

Each job reads a raw table as a stream of new files with its declared schema and processes every micro-batch
with ``foreachBatch``: the batch is de-duplicated against what earlier batches stored, and its contribution is
written to a folder named after the batch id. A batch replayed after a restart overwrites its own folder, so
results are exact however late a row arrives and never double-count.
"""
