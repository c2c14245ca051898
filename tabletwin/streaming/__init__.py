"""Staging, masking and monitoring with Structured Streaming.

Each sink exposes a ``DataStreamWriter``, so the caller chooses the trigger. Checkpoints are stored next to the output,
and every sink commits each micro-batch exactly once across restarts. Late data is never dropped.
"""
