"""Structured Streaming jobs over the feeds.

Each job reads a feed as a stream of parquet files with its declared
schema and keeps its progress in a checkpoint folder below the shared
checkpoint directory, so a restarted job resumes where it stopped.  Sinks
are either Spark's exactly-once file sink or ``foreachBatch`` merges that
are idempotent per batch, so a batch replayed after a failure leaves the
same result.
"""
