"""Structured Streaming versions of the feed jobs.

Each stream reads card rows as they land, keeps its progress in a
checkpoint folder and writes its result with ``foreachBatch`` into a table
whose every version is committed in a small log keyed by batch id.  A batch
replayed after a restart finds its id already committed and is skipped, so
results are exactly once and a stopped stream resumes where it left off.
"""
