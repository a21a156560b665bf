"""Structured Streaming versions of the log, report, session and model jobs.

Every job runs with a checkpoint folder and ``availableNow`` triggers: it
processes what has arrived, stops, and resumes from the checkpoint on the next
run without losing or repeating input.
"""
