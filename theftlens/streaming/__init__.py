"""Structured Streaming versions of the incremental jobs.

Each job reads a table folder as a file stream, keeps its running result in Spark's
state store, and hands every micro-batch to ``foreachBatch``, which writes the batch's
rows into ``batch_id=<n>`` of a Parquet log with dynamic partition overwrite.  A batch
that is replayed after a failure rewrites exactly its own partition, and the checkpoint
records which input files were consumed, so stopping and restarting at any point
neither loses nor double-counts input.  Readers fold the log into the current result.
"""
