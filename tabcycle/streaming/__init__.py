"""Structured Streaming jobs.

Each job takes a streaming DataFrame and a workspace, and returns a writer that can be started
with any trigger. Checkpoints are stored in the workspace and every append carries its micro-batch's
idempotency token, so restarts resume from the checkpoint and replays do not create duplicates.
"""
