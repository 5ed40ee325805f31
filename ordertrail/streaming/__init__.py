"""Structured Streaming jobs over appended change-log and extract files.

Every job keeps its progress in a checkpoint folder.  Outputs are either
written through Spark's exactly-once file sink or, from ``foreachBatch``, into
attempt folders that count only once a commit marker names them, so a restart
replays at most the unfinished batch and never deletes or duplicates output.
"""
