"""Streaming queries that incrementally update a store's tables.

No query uses a watermark: data can arrive days late, and late rows must still update the result.
Each ``follow_*`` function returns a writer to ``start()`` with any trigger. Each has a matching backfill
function that takes a session and an input folder, replays the archived feed into a scratch store and
returns the stored table.
"""
