"""Structured Streaming jobs.

Each job stores its checkpoint next to its output, so restarting it with the same folder resumes it.
Without an ``interval``, a job processes the available data and stops; with one, it keeps running.
"""
