"""Incremental jobs over the Bronze landing zone with Structured Streaming.

Sources are file streams over landed runs; progress lives in a checkpoint folder, so a stopped
job resumes where it stopped. Sinks are either Spark's exactly-once file sink or `foreachBatch`
writers that version their output by batch id: a replayed batch rewrites the same version, so
replays change nothing.
"""
