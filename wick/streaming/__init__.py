"""Structured Streaming jobs over landed feeds.

Each job reads a landed table as a file stream with an explicit schema, keeps
its progress (and any state) in a checkpoint folder, and writes idempotently:
a replayed micro-batch overwrites exactly what its first attempt wrote, so a
stop and restart neither loses nor repeats input.
"""
