"""Structured Streaming jobs that incrementally update tables as billing rows and provider responses arrive.

Billing rows can arrive arbitrarily late, so no watermark could safely evict a key from Spark's state store.
These jobs keep their state in stored tables instead. Each micro-batch is reduced to one row per key and upserted
into the buckets containing those keys. A table commits the batch ID atomically with the data, so replaying a batch
after a restart is idempotent.
"""
