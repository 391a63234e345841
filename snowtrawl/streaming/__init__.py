"""Structured Streaming jobs.

Each job is a function that takes a workspace and a streaming DataFrame and returns a ``StreamJob``.
The source may be a directory of files or a broker; ``replay`` feeds a job from a landing zone table.
"""
