"""Streaming versions of the file-listing reports and of tissue volumes.

Each job starts a Structured Streaming query on a streaming DataFrame, keeps its
state in the query checkpoint and writes to a change log (see ``changelog``); a
``*_current`` function reads the report as of the last committed micro-batch.
"""
