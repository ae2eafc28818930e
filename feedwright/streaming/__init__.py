"""Structured Streaming jobs: land feed files as they arrive and merge them into the stored feed.

A stream lists the arriving files, empty ones included, exactly once per checkpoint; the lines of a
micro-batch are then read in splits, so a large file is shared by several tasks and keeps its line
numbers. Every micro-batch is written with idempotent writes keyed by the batch id, so a
restart that replays a batch replaces that batch's output instead of duplicating it.
"""

__all__ = []
