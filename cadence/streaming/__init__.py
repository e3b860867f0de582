"""Structured Streaming versions of the jobs.

Streams read the activity log (or profile changes, or raw log lines) as
files arriving in a folder, with a checkpoint that lets a stopped query
resume without losing or repeating input.  Event time is the action's
``ts``; watermarks of five days keep rows that arrive up to four days late
while bounding state.
"""
