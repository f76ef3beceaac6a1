"""Structured Streaming jobs.

Each job module has a `start_...` function that takes streaming DataFrames from any source, and a `stream_...`
function that replays a stored table through it and returns the final result.
"""
