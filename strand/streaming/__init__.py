"""Structured Streaming jobs.

Every job reads files arriving in a folder, keeps its progress and state in
a checkpoint folder, and writes with exactly-once effect: either Spark's
file sink (which records committed files in its own log) or a keyed table
whose batches are numbered by the micro-batch id, so a batch replayed after
a restart is recognised and skipped.  Running a job again with the same
checkpoint resumes after the last committed batch; with no new files it
changes nothing.
"""
