"""Structured Streaming jobs that update their outputs incrementally.

Each job takes a streaming DataFrame and a store, and returns the running query. Checkpoints are kept in that
store, so a restarted job resumes without losing or double-counting rows. No job uses a watermark, so late data
is never dropped.
"""
