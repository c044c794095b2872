"""Structured Streaming versions of the batch jobs.

Each ``start_*`` function returns the running query. Without an ``interval``, the query processes
all available data and stops; with one, such as '1 minute', it runs on that trigger interval.
Progress is checkpointed under the warehouse's state folder after each micro-batch, and replaying
a batch after a restart is idempotent. No stream uses a watermark, because corrections must be
applied no matter how late they arrive.
"""
