"""Structured Streaming jobs over the order and return feeds.

Each job takes a streaming DataFrame, a sink folder and a checkpoint folder,
and returns the started query.  Progress and operator state live in the
checkpoint, so a stopped job resumes where it left off without losing or
repeating rows.
"""
