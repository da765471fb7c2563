"""Structured Streaming jobs.

Each `start_*` function starts a streaming query that checkpoints to the warehouse, so it resumes
after a restart. Each `stream_*` function replays a stored table through such a query and returns
the final state. No job sets a watermark, so late data is never dropped.
"""
