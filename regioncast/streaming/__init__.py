"""Structured Streaming jobs over files landing in a folder.

Every job reads its input as a file stream (oldest files first), keeps its progress in a
checkpoint folder, and writes with idempotent per-batch commits, so a restart resumes where it
stopped without losing or repeating anything.  ``trigger(availableNow=True)`` drains whatever
has landed and stops; a long-running deployment uses a processing-time trigger instead.
"""
