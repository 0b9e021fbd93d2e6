"""Structured Streaming jobs that incrementally maintain a result table.

Ledger rows can arrive months late and none may be dropped, so no watermark could ever evict them from Spark's state
store. These jobs therefore persist their state in stored tables. Each micro-batch appends to those tables, or rewrites
only the affected partitions.
"""
