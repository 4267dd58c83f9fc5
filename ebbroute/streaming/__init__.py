"""Structured Streaming jobs for the map edit and elevation update feeds.

Each `follow_*` function starts a query that stores its checkpoint and output in one directory and
resumes from there. None uses a watermark, because late data must never be dropped. State
therefore grows with the feed; on a cluster, use the RocksDB state store.
"""
