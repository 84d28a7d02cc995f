"""Structured Streaming versions of intake and fact maintenance, restartable from checkpoints."""
