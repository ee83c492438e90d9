"""Structured Streaming jobs that incrementally update stored tables.

Receipts can arrive years late and must still be counted, so state cannot be evicted with a
watermark. The jobs therefore keep their state in the tables they maintain, and the cost of a
micro-batch scales with the data it affects. Totals are appended as increments and aggregated on
read or compaction. Tables used for lookups are partitioned by receipt id range, and each
micro-batch reads only the ranges it needs.
"""
