"""Structured Streaming jobs.

Each ``start_*`` function takes a streaming DataFrame and an output location, which also holds
the checkpoint, and returns the running query. With ``every=None`` it processes all available input
and stops; with a trigger interval such as ``"1 minute"`` it keeps running. Restarting with the same
location resumes from the checkpoint with exactly-once semantics.
"""
