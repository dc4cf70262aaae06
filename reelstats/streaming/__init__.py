"""Structured Streaming versions of the running-count and ingest jobs.

Each job reads a table's files as a file stream, keeps its running state in Spark's
checkpointed state store and publishes every micro-batch's changed rows to a changelog
table (see ``reelstats.streaming.sinks``).  A stop and restart resumes from the checkpoint;
a micro-batch replayed after a failure writes the same rows again under the same batch id,
which the current-table view collapses, so nothing is lost or counted twice.

Current ratings and ingested rating lines need no running state: each batch is merged into their tables, which are complete on disk
after it.
"""
