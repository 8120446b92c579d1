"""Structured Streaming versions of the roll-ups, conversions and parsers.

Every job is checkpointed under a caller-chosen folder: a restart resumes from
the checkpoint, and outputs are written so that re-running a micro-batch
replaces what it wrote rather than adding to it.
"""
