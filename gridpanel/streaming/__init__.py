"""Structured Streaming jobs that incrementally update stored results as raw data arrives.

Rows can arrive weeks late and must not be dropped, so no watermark could finalize an hourly window,
and a streaming aggregation would accumulate unbounded state. These jobs are stateless instead:
each micro-batch is merged into the affected market and month partitions of a stored table.
"""
