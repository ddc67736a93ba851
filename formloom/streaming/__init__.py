"""Structured Streaming jobs over change feeds and file arrival feeds.

Each job has `start(checkpoint_dir)`, which returns the running query, and `read()`, which returns
the output written so far. When restarted with the same directories, a job resumes from its
checkpoint without losing or duplicating rows.
"""
