"""Structured Streaming jobs.

Each job reads files as they arrive, keeps its progress and state in a checkpoint
folder, and writes an output table whose final content equals the batch query over
all rows seen. A stop and restart resumes from the checkpoint: micro-batches that
were planned but not committed are replayed, and every sink write is keyed by the
micro-batch id, so a replay overwrites instead of adding.
"""
