"""Structured Streaming jobs.

Each ``start_*`` function takes a streaming DataFrame and a store, and returns the running query.
Progress is checkpointed in the store, and every micro-batch writes under its own run ID, so a
restarted query neither loses nor duplicates rows. Late data is never dropped.
"""
