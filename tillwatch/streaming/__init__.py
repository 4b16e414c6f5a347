"""Structured Streaming jobs.

No job uses a watermark, so late data is never dropped. Without a watermark, Spark's state store
could never evict state, so the jobs keep their state in stored tables instead, and each micro-batch
reads only the hourly partitions that it affects.
"""
