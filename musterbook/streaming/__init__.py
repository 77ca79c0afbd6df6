"""Structured Streaming jobs.

Each job stores a checkpoint next to its output tables and resumes from it on restart. Without an
`interval`, a job processes the available data and exits, which suits scheduled runs. With one, such
as "30 minutes", it keeps running.
"""
