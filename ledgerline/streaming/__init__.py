"""Structured Streaming jobs: continuous transaction ingestion with upserts, daily totals
with a lateness bound and a side output of late rows, and continuous customer edits.

Every job takes a streaming DataFrame of raw feed rows plus the folders of its output
table and its checkpoint, and returns the started StreamingQuery. Sinks are written so
that replaying a micro-batch after a failure or restart leaves the same result.
"""
