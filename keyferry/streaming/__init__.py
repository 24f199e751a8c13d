"""Structured Streaming jobs over change feeds.

Each job takes a streaming DataFrame and returns a `DataStreamWriter` with its checkpoint location
set, ready to start with any trigger. No job uses an event-time watermark: replication tools can
redeliver rows or send an update's before or after image weeks late, and these must not be dropped.
"""
