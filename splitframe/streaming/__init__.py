"""Structured Streaming jobs over the live event log and live visit actions.

Events can arrive days late and must still be counted, so no job sets a watermark. Per-session totals use built-in
aggregations in update mode with the RocksDB state store, so each micro-batch reads and writes only its own keys.
Rows are partially aggregated before the shuffle by session, so a hot session does not cause skew.
"""
