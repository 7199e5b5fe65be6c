"""Structured Streaming jobs.

Each job takes a streaming DataFrame and returns unstarted writers, so the caller sets the trigger.
Checkpoints are stored in the output folder, so a job restarted on the same folder resumes with
exactly-once semantics.
"""
