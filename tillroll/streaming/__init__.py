"""Structured Streaming jobs: live revenue, status-feed dedup and counts,
and continuous loading of the text extracts.

Each job reads files arriving in a landing folder, keeps its progress and
state in a checkpoint folder (on the shared file system), and writes its
results so that a replayed micro-batch produces the same files again:
restarts neither lose nor double-count input.
"""
