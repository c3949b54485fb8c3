"""Structured Streaming jobs that incrementally update stored tables.

Notifications can arrive days late and must still be counted, so no job uses a watermark or depends
on batch boundaries or arrival order. Sums need no streaming state: each batch is merged into only
the affected monthly or daily partitions of the stored table. Spark's state store is used where a
batch needs point lookups by key, such as for deduplication.

Every job returns its running ``StreamingQuery``.
"""
