"""Structured Streaming jobs for the feed and the trade log.

Each job takes a streaming DataFrame, an output location and a ``StreamRun``, and returns the started
query. Jobs can be stopped or crash at any point and restart without data loss or double counting.
Results are independent of micro-batch boundaries.
"""
