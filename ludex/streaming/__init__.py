"""Structured Streaming versions of the ingest and serving jobs.

Every stream uses ``foreachBatch``: a micro-batch is processed with the same
batch operators as the offline jobs, and its result is written to a folder
named after the batch id. A replayed batch (after a failure between the write
and the checkpoint commit) overwrites exactly its own folder, so output is
exactly once. Tables kept current by a stream are append-only sets of batch
outputs that readers merge by key (highest rating, latest save); the merge
is order independent, so late or replayed batches can never roll a key back.
"""
