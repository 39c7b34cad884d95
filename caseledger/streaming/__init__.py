"""Structured Streaming jobs.

Each job starts a query and returns it. By default, the query stops after processing all available
input; given a trigger ``interval`` such as ``"30 seconds"``, it keeps running. Restarting a job
with the same ``checkpoint`` resumes where it stopped.
"""
